-- Network curve per hour bucket starting in the 24 hours before 2026-04-02 18:00 UTC.
WITH hourly AS (
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', collected_at))) AS hour_bucket,
           station_code, station_name,
           ((200 * sum(bikes_available) + count(*)) // (2 * count(*))) AS bikes_c,
           CASE WHEN count(occupancy_rate) > 0 THEN
               (2 * sum(CAST(occupancy_rate * 10000 AS BIGINT)) + count(occupancy_rate))
               // (2 * count(occupancy_rate)) END AS occ_u,
           count(*) FILTER (WHERE docks_available = 0) AS sat,
           count(*) FILTER (WHERE bikes_available = 0) AS emp
    FROM station_snapshots
    GROUP BY 1, 2, 3
)
SELECT hour_bucket, hour(timezone('UTC', hour_bucket))::INTEGER AS hour_of_day,
       (((2 * sum(bikes_c) + 10 * count(bikes_c)) // (20 * count(bikes_c)))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) AS avg_bikes,
       CASE WHEN count(occ_u) > 0 THEN
           (((2 * sum(occ_u) + 10 * count(occ_u)) // (20 * count(occ_u)))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) END AS occupancy_pct,
       sum(sat)::BIGINT AS saturated_count, sum(emp)::BIGINT AS empty_count,
       count(DISTINCT station_code)::BIGINT AS station_count
FROM hourly
WHERE hour_bucket >= TIMESTAMPTZ '2026-04-02 18:00:00+00' - INTERVAL 24 HOUR
GROUP BY hour_bucket ORDER BY hour_bucket
