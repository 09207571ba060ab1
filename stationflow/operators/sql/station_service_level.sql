-- Daily share of snapshots in which a station could both rent out and take back a bike.
SELECT station_code, CAST(timezone('UTC', collected_at) AS DATE) AS collected_date,
       count(*)::BIGINT AS snapshot_count,
       count(*) FILTER (WHERE station_status = 'en_service' AND bikes_available > 0 AND docks_available > 0)::BIGINT AS serviceable,
       count(*) FILTER (WHERE bikes_available = 0)::BIGINT AS empty,
       count(*) FILTER (WHERE docks_available = 0)::BIGINT AS saturated,
       (((2000 * count(*) FILTER (WHERE station_status = 'en_service' AND bikes_available > 0 AND docks_available > 0)
          + count(*)) // (2 * count(*)))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) AS service_pct
FROM station_snapshots GROUP BY 1, 2
