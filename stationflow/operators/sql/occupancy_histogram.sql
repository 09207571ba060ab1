-- Hourly snapshots and stations per occupancy band of one tenth (-1 unknown, 10 above capacity).
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', collected_at))) AS hour_bucket,
       (CASE WHEN occupancy_rate IS NULL THEN -1
             WHEN occupancy_rate > 1 THEN 10
             ELSE least(CAST(floor(occupancy_rate * 10) AS INTEGER), 9) END)::INTEGER AS band,
       count(*)::BIGINT AS snapshot_count, count(DISTINCT station_code)::BIGINT AS station_count
FROM station_snapshots GROUP BY 1, 2
