-- Changes of a station's status between consecutive snapshots; both closed spellings are one status.
WITH s AS (
    SELECT station_code, collected_at,
           CASE WHEN station_status IN ('fermée', 'fermée') THEN 'fermee' ELSE station_status END AS status,
           snapshot_id
    FROM station_snapshots
), l AS (
    SELECT *, lag(status) OVER w AS prev_status, lag(collected_at) OVER w AS prev_at
    FROM s WINDOW w AS (PARTITION BY station_code ORDER BY collected_at, snapshot_id)
)
SELECT station_code, collected_at AS changed_at, prev_at AS previous_at,
       prev_status AS from_status, status AS to_status
FROM l WHERE prev_at IS NOT NULL AND status IS DISTINCT FROM prev_status
