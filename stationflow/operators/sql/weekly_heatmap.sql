-- Weekday x hour means of the hourly rollup over the 30 days before 2026-04-02 18:00 UTC.
WITH hourly AS (
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', collected_at))) AS hour_bucket,
           station_code, station_name,
           ((200 * sum(bikes_available) + count(*)) // (2 * count(*))) AS bikes_c,
           CASE WHEN count(occupancy_rate) > 0 THEN
               (2 * sum(CAST(occupancy_rate * 10000 AS BIGINT)) + count(occupancy_rate))
               // (2 * count(occupancy_rate)) END AS occ_u
    FROM station_snapshots
    GROUP BY 1, 2, 3
)
SELECT rpad(dayname(timezone('UTC', hour_bucket)), 9, ' ') AS day_name,
       dayofweek(timezone('UTC', hour_bucket))::INTEGER AS day_of_week,
       hour(timezone('UTC', hour_bucket))::INTEGER AS hour_of_day,
       CASE WHEN count(occ_u) > 0 THEN
           (((2 * sum(occ_u) + 10 * count(occ_u)) // (20 * count(occ_u)))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) END AS occupancy_pct,
       (((2 * sum(bikes_c) + 10 * count(bikes_c)) // (20 * count(bikes_c)))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) AS avg_bikes
FROM hourly
WHERE hour_bucket >= TIMESTAMPTZ '2026-04-02 18:00:00+00' - INTERVAL 30 DAY
GROUP BY 1, 2, 3 ORDER BY 2, 3
