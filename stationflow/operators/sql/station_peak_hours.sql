-- Fullest and emptiest hour of day per station by exact mean occupancy, ties to the smaller hour.
WITH h AS (
    SELECT station_code, hour(timezone('UTC', collected_at)) AS hr,
           sum(CAST(occupancy_rate * 10000 AS BIGINT)) AS s, count(occupancy_rate) AS n
    FROM station_snapshots WHERE occupancy_rate IS NOT NULL GROUP BY 1, 2
), hi AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY s::DOUBLE / n DESC, hr) AS rn FROM h) WHERE rn = 1
), lo AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY s::DOUBLE / n ASC, hr) AS rn FROM h) WHERE rn = 1
)
SELECT hi.station_code, hi.hr::INTEGER AS fullest_hour, lo.hr::INTEGER AS emptiest_hour,
       (((2 * hi.s + hi.n) // (2 * hi.n))::DECIMAL(18, 0) * 0.0001)::DECIMAL(5, 4) AS max_occupancy,
       (((2 * lo.s + lo.n) // (2 * lo.n))::DECIMAL(18, 0) * 0.0001)::DECIMAL(5, 4) AS min_occupancy
FROM hi JOIN lo USING (station_code)
