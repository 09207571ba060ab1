-- Per station, weekday and hour over the 30 days before 2026-04-02 18:00 UTC: occupancy % and mean bikes.
SELECT station_code, dayofweek(timezone('UTC', collected_at))::INTEGER AS day_of_week,
       hour(timezone('UTC', collected_at))::INTEGER AS hour_of_day,
       count(*)::BIGINT AS snapshot_count,
       CASE WHEN count(occupancy_rate) > 0 THEN
           (((2 * sum(CAST(occupancy_rate * 10000 AS BIGINT)) + 10 * count(occupancy_rate))
             // (20 * count(occupancy_rate)))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) END AS occupancy_pct,
       (((20 * sum(bikes_available) + count(bikes_available)) // (2 * count(bikes_available)))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) AS avg_bikes
FROM station_snapshots
WHERE collected_at >= TIMESTAMPTZ '2026-04-02 18:00:00+00' - INTERVAL 30 DAY
GROUP BY 1, 2, 3
