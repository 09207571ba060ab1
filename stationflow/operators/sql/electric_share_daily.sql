-- Daily mechanical and electric bikes on offer per station.
SELECT station_code, CAST(timezone('UTC', collected_at) AS DATE) AS collected_date,
       sum(mechanical_bikes)::BIGINT AS mechanical, sum(electric_bikes)::BIGINT AS electric,
       CASE WHEN sum(mechanical_bikes) + sum(electric_bikes) > 0 THEN
           (((2000 * sum(electric_bikes) + sum(mechanical_bikes) + sum(electric_bikes))
             // (2 * (sum(mechanical_bikes) + sum(electric_bikes))))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) END AS electric_pct,
       count(*) FILTER (WHERE electric_bikes > 0 AND mechanical_bikes = 0)::BIGINT AS electric_only_snapshots,
       count(*)::BIGINT AS snapshot_count
FROM station_snapshots GROUP BY 1, 2
