-- Stations whose newest snapshot is older than 10 minutes before 2026-04-02 18:00 UTC.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY collected_at DESC) AS rn
        FROM station_snapshots) WHERE rn = 1
)
SELECT station_code, station_name, station_status, collected_at,
       ((epoch_us(TIMESTAMPTZ '2026-04-02 18:00:00+00') - epoch_us(collected_at)) // 60000000)::BIGINT AS minutes_since
FROM latest
WHERE collected_at < TIMESTAMPTZ '2026-04-02 18:00:00+00' - INTERVAL 10 MINUTE
