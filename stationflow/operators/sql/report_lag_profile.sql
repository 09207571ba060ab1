-- Hourly profile of collected_at minus last_reported in whole seconds (lower median).
WITH l AS (
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', collected_at))) AS hour_bucket, last_reported,
           CASE WHEN last_reported IS NULL THEN NULL
                WHEN epoch_us(collected_at) >= epoch_us(last_reported)
                THEN (epoch_us(collected_at) - epoch_us(last_reported)) // 1000000
                ELSE -((epoch_us(last_reported) - epoch_us(collected_at)) // 1000000) END AS lag
    FROM station_snapshots
)
SELECT hour_bucket, count(*)::BIGINT AS snapshot_count,
       count(*) FILTER (WHERE last_reported IS NULL)::BIGINT AS missing_report,
       quantile_disc(lag, 0.5)::BIGINT AS median_lag_seconds,
       max(lag)::BIGINT AS max_lag_seconds,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS negative_lag_count
FROM l GROUP BY hour_bucket
