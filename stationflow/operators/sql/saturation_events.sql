-- Saturated / cleared events per station in collected_at order (a first row counts if saturated).
WITH s AS (
    SELECT station_code, collected_at, bikes_available, capacity, docks_available = 0 AS sat,
           lag(docks_available = 0) OVER w AS prev_sat, lag(collected_at) OVER w AS prev_at
    FROM station_snapshots
    WINDOW w AS (PARTITION BY station_code ORDER BY collected_at, snapshot_id)
)
SELECT station_code, collected_at AS event_at, CASE WHEN sat THEN 'saturated' ELSE 'cleared' END AS event,
       bikes_available, capacity
FROM s
WHERE (prev_at IS NULL AND sat) OR (prev_at IS NOT NULL AND sat IS DISTINCT FROM prev_sat)
