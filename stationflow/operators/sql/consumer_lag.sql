-- Records and seconds by which each consumer group's committed position trails each partition's end.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM station_messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset, max("timestamp") AS last_ts FROM r GROUP BY 1, 2),
o AS (SELECT DISTINCT ON (group_id, topic, "partition") * FROM consumer_offsets)
SELECT o.group_id, o.topic, o."partition", o.committed_offset, e.end_offset,
       (e.end_offset - o.committed_offset)::BIGINT AS lag_records,
       CASE WHEN e.end_offset - o.committed_offset = 0 THEN 0
            WHEN c."timestamp" IS NULL THEN NULL
            ELSE (epoch_us(e.last_ts) - epoch_us(c."timestamp")) // 1000000 END::BIGINT AS lag_seconds
FROM o LEFT JOIN ends e ON e.topic = o.topic AND e."partition" = o."partition"
LEFT JOIN r c ON c.topic = o.topic AND c."partition" = o."partition" AND c."offset" = o.committed_offset
