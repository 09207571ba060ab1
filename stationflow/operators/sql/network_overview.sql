-- Live overview at 2026-04-02 18:00 UTC over stations whose newest snapshot is at most 5 minutes old.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY collected_at DESC) AS rn
        FROM station_snapshots) WHERE rn = 1
), kept AS (
    SELECT * FROM latest WHERE collected_at >= TIMESTAMPTZ '2026-04-02 18:00:00+00' - INTERVAL 5 MINUTE
)
SELECT count(*)::BIGINT AS total_stations,
       count(*) FILTER (WHERE station_status = 'en_service')::BIGINT AS active_stations,
       count(*) FILTER (WHERE station_status = 'hors_service')::BIGINT AS out_of_service_stations,
       count(*) FILTER (WHERE bikes_available = 0)::BIGINT AS empty_stations,
       count(*) FILTER (WHERE docks_available = 0)::BIGINT AS saturated_stations,
       sum(bikes_available)::BIGINT AS total_bikes,
       sum(mechanical_bikes)::BIGINT AS total_mechanical,
       sum(electric_bikes)::BIGINT AS total_electric,
       sum(docks_available)::BIGINT AS total_docks,
       CASE WHEN count(occupancy_rate) > 0 THEN
           (((2 * sum(CAST(occupancy_rate * 10000 AS BIGINT)) + 10 * count(occupancy_rate))
             // (20 * count(occupancy_rate)))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) END AS occupancy_pct
FROM kept
