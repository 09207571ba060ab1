-- Per UTC date, stations ranked 1 to 10 by mean occupancy (ties at the cut kept).
WITH g AS (
    SELECT CAST(timezone('UTC', collected_at) AS DATE) AS collected_date, station_code,
           sum(CAST(occupancy_rate * 10000 AS BIGINT)) AS s, count(*) AS n,
           count(*) FILTER (WHERE docks_available = 0) AS sat
    FROM station_snapshots WHERE occupancy_rate IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, rank() OVER (PARTITION BY collected_date ORDER BY s::DOUBLE / n DESC) AS rk FROM g)
SELECT collected_date, station_code,
       (((2 * s + n) // (2 * n))::DECIMAL(18, 0) * 0.0001)::DECIMAL(5, 4) AS avg_occupancy_rate,
       sat::BIGINT AS saturated_count, n::BIGINT AS snapshot_count, rk::INTEGER AS rank
FROM r WHERE rk <= 10
