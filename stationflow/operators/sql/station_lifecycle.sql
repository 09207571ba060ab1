-- First and last report, active days, current capacity and activity at 2026-04-02 18:00 UTC per station.
SELECT station_code, min(collected_at) AS first_seen, max(collected_at) AS last_seen,
       count(DISTINCT CAST(timezone('UTC', collected_at) AS DATE))::BIGINT AS active_days,
       count(*)::BIGINT AS snapshot_count,
       arg_max(capacity, collected_at)::INTEGER AS capacity_now,
       max(collected_at) >= TIMESTAMPTZ '2026-04-02 18:00:00+00' - INTERVAL 1 DAY AS is_active
FROM station_snapshots GROUP BY station_code
