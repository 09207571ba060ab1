-- Maximal runs of consecutive snapshots of a station with no bikes.
WITH s AS (
    SELECT station_code, collected_at, snapshot_id, bikes_available = 0 AS c,
           lag(bikes_available = 0) OVER w AS pc,
           lead(collected_at) OVER w AS next_at
    FROM station_snapshots
    WINDOW w AS (PARTITION BY station_code ORDER BY collected_at, snapshot_id)
), m AS (
    SELECT *, sum(CASE WHEN c AND NOT coalesce(pc, false) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY station_code ORDER BY collected_at, snapshot_id) AS run_id
    FROM s
), e AS (
    SELECT station_code, run_id, min(collected_at) AS start_at, max(collected_at) AS end_at,
           arg_max_null(next_at, collected_at) AS recovered_at, count(*)::BIGINT AS snapshot_count
    FROM m WHERE c GROUP BY station_code, run_id
)
SELECT station_code, start_at, end_at, recovered_at, snapshot_count,
       ((epoch_us(recovered_at) - epoch_us(start_at)) // 1000000)::BIGINT AS duration_seconds
FROM e
