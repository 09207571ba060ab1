-- Ranking run at 2026-04-02 18:00 UTC over the trailing 24 hours, one row per station.
WITH w AS (
    SELECT * FROM station_snapshots
    WHERE collected_at >= TIMESTAMPTZ '2026-04-02 18:00:00+00' - INTERVAL 24 HOUR
      AND occupancy_rate IS NOT NULL
), g AS (
    SELECT station_code, station_name,
           sum(CAST(occupancy_rate * 10000 AS BIGINT)) AS s_occ, count(*) AS n,
           sum(bikes_available) AS s_bikes,
           count(*) FILTER (WHERE docks_available = 0) AS sat,
           count(*) FILTER (WHERE bikes_available = 0) AS emp
    FROM w GROUP BY station_code, station_name
), r AS (
    SELECT *,
           rank() OVER (ORDER BY s_occ::DOUBLE / n DESC) AS rank_saturation,
           rank() OVER (ORDER BY s_bikes::DOUBLE / n ASC) AS rank_availability
    FROM g
), best AS (
    SELECT *, row_number() OVER (PARTITION BY station_code
                                 ORDER BY rank_saturation, station_name ASC NULLS LAST) AS pick
    FROM r
)
SELECT TIMESTAMPTZ '2026-04-02 18:00:00+00' AS computed_at, station_code, station_name,
       (((2 * s_occ + n) // (2 * n))::DECIMAL(18, 0) * 0.0001)::DECIMAL(5, 4) AS avg_occupancy_rate,
       (((200 * s_bikes + n) // (2 * n))::DECIMAL(18, 0) * 0.01)::DECIMAL(8, 2) AS avg_bikes_available,
       sat::INTEGER AS saturation_minutes, emp::INTEGER AS empty_minutes,
       rank_saturation::INTEGER AS rank_saturation, rank_availability::INTEGER AS rank_availability
FROM best WHERE pick = 1
