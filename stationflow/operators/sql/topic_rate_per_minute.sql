-- Distinct records, keys and value bytes per topic, partition and publish minute.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM station_messages)
SELECT topic, "partition",
       timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS minute,
       count(*)::BIGINT AS records, count(DISTINCT key)::BIGINT AS distinct_keys,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM r GROUP BY 1, 2, 3
