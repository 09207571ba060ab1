-- Network trend per UTC day from midnight seven days before 2026-04-02.
WITH daily AS (
    SELECT timezone('UTC', date_trunc('day', timezone('UTC', collected_at))) AS day_bucket,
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
SELECT day_bucket,
       (((2 * sum(bikes_c) + 10 * count(bikes_c)) // (20 * count(bikes_c)))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) AS avg_bikes,
       CASE WHEN count(occ_u) > 0 THEN
           (((2 * sum(occ_u) + 10 * count(occ_u)) // (20 * count(occ_u)))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) END AS occupancy_pct,
       sum(sat)::BIGINT AS saturated_count, sum(emp)::BIGINT AS empty_count,
       count(DISTINCT station_code)::BIGINT AS station_count
FROM daily
WHERE day_bucket >= TIMESTAMPTZ '2026-03-26 00:00:00+00'
GROUP BY day_bucket ORDER BY day_bucket
