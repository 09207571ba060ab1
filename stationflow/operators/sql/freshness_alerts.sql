-- Empty 10-minute windows (aligned to UTC midnight) between the first and the last window holding data.
WITH w AS (
    SELECT DISTINCT (epoch_us(collected_at) // 600000000) AS k FROM station_snapshots
), span AS (SELECT min(k) AS lo, max(k) AS hi FROM w),
grid AS (SELECT unnest(generate_series(lo, hi)) AS k FROM span)
SELECT make_timestamptz(k * 600000000) AS window_start, make_timestamptz((k + 1) * 600000000) AS window_end
FROM grid WHERE k NOT IN (SELECT k FROM w)
