-- Hourly bike mix over snapshots of the 24 hours before 2026-04-02 18:00 UTC.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', collected_at))) AS hour_bucket,
       sum(mechanical_bikes)::BIGINT AS total_mechanical,
       sum(electric_bikes)::BIGINT AS total_electric,
       sum(mechanical_bikes + electric_bikes)::BIGINT AS total_bikes,
       CASE WHEN sum(mechanical_bikes + electric_bikes) > 0 THEN
           (((2000 * sum(electric_bikes) + sum(mechanical_bikes + electric_bikes))
             // (2 * sum(mechanical_bikes + electric_bikes)))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) END AS electric_pct,
       count(*) FILTER (WHERE electric_bikes > 0 AND mechanical_bikes = 0)::BIGINT AS electric_only_snapshots
FROM station_snapshots
WHERE collected_at >= TIMESTAMPTZ '2026-04-02 18:00:00+00' - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY 1
