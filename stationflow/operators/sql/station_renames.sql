-- Codes seen under two or more names, one row per name (a null name counts as a name).
WITH n AS (
    SELECT station_code, station_name, min(collected_at) AS first_seen, max(collected_at) AS last_seen,
           count(*)::BIGINT AS snapshot_count
    FROM station_snapshots GROUP BY station_code, station_name
), c AS (SELECT station_code, count(*)::BIGINT AS name_count FROM n GROUP BY station_code)
SELECT n.*, c.name_count FROM n JOIN c USING (station_code) WHERE c.name_count >= 2
