-- Versions of each station's name, capacity and coordinates with validity intervals.
WITH s AS (
    SELECT *,
           CASE WHEN lag(collected_at) OVER w IS NULL
                  OR station_name IS DISTINCT FROM lag(station_name) OVER w
                  OR capacity IS DISTINCT FROM lag(capacity) OVER w
                  OR latitude IS DISTINCT FROM lag(latitude) OVER w
                  OR longitude IS DISTINCT FROM lag(longitude) OVER w
                THEN 1 ELSE 0 END AS starts
    FROM station_snapshots
    WINDOW w AS (PARTITION BY station_code ORDER BY collected_at, snapshot_id)
)
SELECT station_code,
       row_number() OVER v::INTEGER AS version,
       collected_at AS valid_from, lead(collected_at) OVER v AS valid_to,
       station_name, capacity, latitude, longitude
FROM s WHERE starts = 1
WINDOW v AS (PARTITION BY station_code ORDER BY collected_at, snapshot_id)
