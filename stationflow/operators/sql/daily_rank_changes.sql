-- Daily saturation rank of each station and its change from the previous calendar day.
WITH g AS (
    SELECT CAST(timezone('UTC', collected_at) AS DATE) AS collected_date, station_code,
           sum(CAST(occupancy_rate * 10000 AS BIGINT)) AS s, count(*) AS n
    FROM station_snapshots WHERE occupancy_rate IS NOT NULL GROUP BY 1, 2
), r AS (SELECT collected_date, station_code, rank() OVER (PARTITION BY collected_date ORDER BY s::DOUBLE / n DESC) AS rk FROM g)
SELECT a.station_code, a.collected_date, a.rk::INTEGER AS rank, b.rk::INTEGER AS previous_rank,
       (b.rk - a.rk)::INTEGER AS rank_change
FROM r a LEFT JOIN r b ON a.station_code = b.station_code AND b.collected_date = a.collected_date - 1
