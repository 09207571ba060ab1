-- Every stored snapshot once, unchanged, with its UTC collection date.
SELECT *, CAST(timezone('UTC', collected_at) AS DATE) AS collected_date
FROM station_snapshots
