-- Per station and day with a contradictory snapshot: counts of each contradiction.
SELECT station_code, CAST(timezone('UTC', collected_at) AS DATE) AS collected_date,
       count(*)::BIGINT AS snapshot_count,
       count(*) FILTER (WHERE bikes_available > capacity)::BIGINT AS over_capacity,
       count(*) FILTER (WHERE mechanical_bikes + electric_bikes <> bikes_available)::BIGINT AS split_mismatch,
       count(*) FILTER (WHERE bikes_available + docks_available > capacity)::BIGINT AS overfull,
       count(*) FILTER (WHERE capacity = 0)::BIGINT AS zero_capacity
FROM station_snapshots GROUP BY 1, 2
HAVING count(*) FILTER (WHERE bikes_available > capacity
                           OR mechanical_bikes + electric_bikes <> bikes_available
                           OR bikes_available + docks_available > capacity) > 0
