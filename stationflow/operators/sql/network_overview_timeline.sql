-- The live overview every 5 minutes from 2026-04-01 18:05 UTC (288 times), over rows collected up to each time.
WITH grid AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2026-04-01 18:05:00+00', TIMESTAMPTZ '2026-04-02 18:00:00+00',
                                  INTERVAL 5 MINUTE)) AS t
), cand AS (
    SELECT g.t, s.*, row_number() OVER (PARTITION BY g.t, s.station_code ORDER BY s.collected_at DESC) AS rn
    FROM grid g JOIN station_snapshots s
      ON s.collected_at <= g.t AND s.collected_at >= g.t - INTERVAL 5 MINUTE
), agg AS (
    SELECT t, count(*) AS total_stations,
           count(*) FILTER (WHERE station_status = 'en_service') AS active_stations,
           count(*) FILTER (WHERE station_status = 'hors_service') AS out_of_service_stations,
           count(*) FILTER (WHERE bikes_available = 0) AS empty_stations,
           count(*) FILTER (WHERE docks_available = 0) AS saturated_stations,
           sum(bikes_available) AS total_bikes, sum(mechanical_bikes) AS total_mechanical,
           sum(electric_bikes) AS total_electric, sum(docks_available) AS total_docks,
           sum(CAST(occupancy_rate * 10000 AS BIGINT)) AS s_occ, count(occupancy_rate) AS n_occ
    FROM cand WHERE rn = 1 GROUP BY t
)
SELECT g.t AS as_of, coalesce(a.total_stations, 0)::BIGINT AS total_stations,
       coalesce(a.active_stations, 0)::BIGINT AS active_stations,
       coalesce(a.out_of_service_stations, 0)::BIGINT AS out_of_service_stations,
       coalesce(a.empty_stations, 0)::BIGINT AS empty_stations,
       coalesce(a.saturated_stations, 0)::BIGINT AS saturated_stations,
       a.total_bikes::BIGINT AS total_bikes, a.total_mechanical::BIGINT AS total_mechanical,
       a.total_electric::BIGINT AS total_electric, a.total_docks::BIGINT AS total_docks,
       CASE WHEN a.n_occ > 0 THEN (((2 * a.s_occ + 10 * a.n_occ) // (20 * a.n_occ))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) END AS occupancy_pct
FROM grid g LEFT JOIN agg a USING (t)
