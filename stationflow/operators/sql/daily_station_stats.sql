-- Daily rollup per station and name over the whole history.
SELECT timezone('UTC', date_trunc('day', timezone('UTC', collected_at))) AS day_bucket,
       station_code, station_name,
       (((200 * sum(bikes_available) + count(bikes_available)) // (2 * count(bikes_available)))::DECIMAL(18, 0) * 0.01)::DECIMAL(8, 2) AS avg_bikes_available,
       (((200 * sum(mechanical_bikes) + count(mechanical_bikes)) // (2 * count(mechanical_bikes)))::DECIMAL(18, 0) * 0.01)::DECIMAL(8, 2) AS avg_mechanical_bikes,
       (((200 * sum(electric_bikes) + count(electric_bikes)) // (2 * count(electric_bikes)))::DECIMAL(18, 0) * 0.01)::DECIMAL(8, 2) AS avg_electric_bikes,
       CASE WHEN count(occupancy_rate) > 0 THEN
           (((2 * sum(CAST(occupancy_rate * 10000 AS BIGINT)) + count(occupancy_rate))
             // (2 * count(occupancy_rate)))::DECIMAL(18, 0) * 0.0001)::DECIMAL(5, 4) END AS avg_occupancy_rate,
       min(bikes_available)::INTEGER AS min_bikes_available,
       max(bikes_available)::INTEGER AS max_bikes_available,
       count(*)::BIGINT AS snapshot_count,
       count(*) FILTER (WHERE docks_available = 0)::BIGINT AS saturated_count,
       count(*) FILTER (WHERE bikes_available = 0)::BIGINT AS empty_count,
       max(capacity)::INTEGER AS capacity
FROM station_snapshots
GROUP BY 1, 2, 3
