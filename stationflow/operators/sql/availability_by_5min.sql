-- Availability every 5 minutes from 2026-04-02 06:00 to 18:00 UTC, newest reading at or before each time.
WITH grid AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2026-04-02 06:00:00+00', TIMESTAMPTZ '2026-04-02 18:00:00+00',
                                  INTERVAL 5 MINUTE)) AS t
), r AS (
    SELECT station_code, collected_at, snapshot_id, bikes_available, docks_available, station_status,
           lead(collected_at) OVER (PARTITION BY station_code ORDER BY collected_at, snapshot_id) AS next_at
    FROM station_snapshots WHERE collected_at <= TIMESTAMPTZ '2026-04-02 18:00:00+00'
)
SELECT r.station_code, g.t, r.bikes_available, r.docks_available, r.station_status,
       r.collected_at AS observed_at,
       ((epoch_us(g.t) - epoch_us(r.collected_at)) // 1000000)::BIGINT AS age_seconds
FROM r JOIN grid g ON g.t >= r.collected_at AND (r.next_at IS NULL OR g.t < r.next_at)
