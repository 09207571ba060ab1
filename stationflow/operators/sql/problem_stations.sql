-- The twenty stations most often not installed over the 7 days before 2026-04-02 18:00 UTC.
WITH g AS (
    SELECT station_code, station_name, count(*) AS snapshot_count,
           count(*) FILTER (WHERE NOT is_installed) AS out_of_service_count,
           count(*) FILTER (WHERE bikes_available > capacity) AS incoherent_count,
           min(collected_at) AS first_snapshot, max(collected_at) AS last_snapshot
    FROM station_snapshots
    WHERE collected_at >= TIMESTAMPTZ '2026-04-02 18:00:00+00' - INTERVAL 7 DAY
    GROUP BY station_code, station_name
)
SELECT station_code, station_name, snapshot_count::BIGINT AS snapshot_count,
       out_of_service_count::BIGINT AS out_of_service_count, incoherent_count::BIGINT AS incoherent_count,
       (((2000 * out_of_service_count + snapshot_count) // (2 * snapshot_count))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) AS out_of_service_pct,
       first_snapshot, last_snapshot
FROM g WHERE out_of_service_count > 0
ORDER BY out_of_service_pct DESC, station_code, station_name NULLS LAST LIMIT 20
