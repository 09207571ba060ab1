-- Intervals longer than 10 minutes between consecutive snapshots of a station.
WITH d AS (
    SELECT station_code, collected_at, lag(collected_at) OVER w AS prev_at
    FROM station_snapshots
    WINDOW w AS (PARTITION BY station_code ORDER BY collected_at, snapshot_id)
)
SELECT station_code, prev_at AS gap_start, collected_at AS gap_end,
       ((epoch_us(collected_at) - epoch_us(prev_at)) // 1000000)::BIGINT AS gap_seconds
FROM d
WHERE prev_at IS NOT NULL AND epoch_us(collected_at) - epoch_us(prev_at) > 600000000
