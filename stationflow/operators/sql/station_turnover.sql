-- Daily bike arrivals and departures per station from consecutive snapshots.
WITH d AS (
    SELECT station_code, collected_at,
           bikes_available - lag(bikes_available) OVER w AS delta,
           lag(collected_at) OVER w AS prev_at
    FROM station_snapshots
    WINDOW w AS (PARTITION BY station_code ORDER BY collected_at, snapshot_id)
)
SELECT station_code, CAST(timezone('UTC', collected_at) AS DATE) AS collected_date,
       sum(CASE WHEN delta > 0 THEN delta ELSE 0 END)::BIGINT AS arrivals,
       sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END)::BIGINT AS departures,
       (sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) - sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END))::BIGINT AS net_change,
       count(*)::BIGINT AS transitions
FROM d WHERE prev_at IS NOT NULL
GROUP BY 1, 2
