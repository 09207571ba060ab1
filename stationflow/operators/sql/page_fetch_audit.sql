-- Per landed collection cycle: pages, failed (null) and empty pages, records, records without a code, distinct codes.
WITH p AS (
    SELECT collected_at, results,
           coalesce(len(results), 0) AS n,
           coalesce(len(list_filter(results, lambda r: r.stationcode IS NULL OR r.stationcode = '')), 0) AS keyless
    FROM station_pages
), c AS (
    SELECT collected_at, count(DISTINCT code) AS distinct_codes
    FROM (SELECT collected_at, unnest(results).stationcode AS code FROM station_pages WHERE results IS NOT NULL)
    WHERE code IS NOT NULL AND code <> '' GROUP BY collected_at
)
SELECT p.collected_at, count(*)::BIGINT AS pages,
       count(*) FILTER (WHERE results IS NULL)::BIGINT AS failed_pages,
       count(*) FILTER (WHERE len(results) = 0)::BIGINT AS empty_pages,
       sum(n)::BIGINT AS records, sum(keyless)::BIGINT AS keyless_records,
       coalesce(any_value(c.distinct_codes), 0)::BIGINT AS distinct_codes
FROM p LEFT JOIN c ON p.collected_at = c.collected_at
GROUP BY p.collected_at
