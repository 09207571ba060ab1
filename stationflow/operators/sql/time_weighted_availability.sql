-- Per station and UTC date: seconds observed, empty and saturated, each snapshot lasting until the next (at most 10 minutes).
WITH s AS (
    SELECT station_code, collected_at, bikes_available, docks_available,
           coalesce(least(epoch_us(lead(collected_at) OVER w) - epoch_us(collected_at), 600000000), 0) AS dur
    FROM station_snapshots
    WINDOW w AS (PARTITION BY station_code ORDER BY collected_at, snapshot_id)
), g AS (
    SELECT station_code, CAST(timezone('UTC', collected_at) AS DATE) AS collected_date,
           sum(dur) AS obs, sum(CASE WHEN bikes_available = 0 THEN dur ELSE 0 END) AS emp,
           sum(CASE WHEN docks_available = 0 THEN dur ELSE 0 END) AS sat
    FROM s GROUP BY 1, 2
)
SELECT station_code, collected_date, (obs // 1000000)::BIGINT AS observed_seconds,
       (emp // 1000000)::BIGINT AS empty_seconds, (sat // 1000000)::BIGINT AS saturated_seconds,
       CASE WHEN obs > 0 THEN (((2000 * emp + obs) // (2 * obs))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) END AS empty_pct,
       CASE WHEN obs > 0 THEN (((2000 * sat + obs) // (2 * obs))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) END AS saturated_pct
FROM g
