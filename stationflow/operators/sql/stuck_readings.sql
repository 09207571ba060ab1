-- Runs of at least two consecutive identical readings spanning six hours or more.
WITH s AS (
    SELECT *, lag(collected_at) OVER w AS prev_at,
           CASE WHEN lag(collected_at) OVER w IS NULL
                  OR bikes_available IS DISTINCT FROM lag(bikes_available) OVER w
                  OR mechanical_bikes IS DISTINCT FROM lag(mechanical_bikes) OVER w
                  OR electric_bikes IS DISTINCT FROM lag(electric_bikes) OVER w
                  OR docks_available IS DISTINCT FROM lag(docks_available) OVER w
                  OR last_reported IS DISTINCT FROM lag(last_reported) OVER w
                THEN 1 ELSE 0 END AS starts
    FROM station_snapshots
    WINDOW w AS (PARTITION BY station_code ORDER BY collected_at, snapshot_id)
), r AS (
    SELECT *, sum(starts) OVER (PARTITION BY station_code ORDER BY collected_at, snapshot_id) AS run_id FROM s
)
SELECT station_code, min(collected_at) AS run_start, max(collected_at) AS run_end,
       count(*)::BIGINT AS snapshot_count, any_value(bikes_available)::INTEGER AS bikes_available,
       any_value(docks_available)::INTEGER AS docks_available, any_value(last_reported) AS last_reported
FROM r GROUP BY station_code, run_id
HAVING count(*) >= 2 AND epoch_us(max(collected_at)) - epoch_us(min(collected_at)) >= 6 * 3600 * 1000000::BIGINT
