-- Warn-only checks over snapshots collected in the 10 minutes before 2026-04-02 18:00 UTC.
WITH w AS (
    SELECT count(*) FILTER (WHERE bikes_available > capacity) AS over_cap, count(*) AS recent
    FROM station_snapshots WHERE collected_at >= TIMESTAMPTZ '2026-04-02 18:00:00+00' - INTERVAL 10 MINUTE
)
SELECT 'bikes_exceed_capacity' AS check_name, over_cap::BIGINT AS observed,
       CASE WHEN over_cap > 0 THEN 'warning' ELSE 'ok' END AS status FROM w
UNION ALL
SELECT 'recent_data_exists', recent::BIGINT, CASE WHEN recent = 0 THEN 'warning' ELSE 'ok' END FROM w
