-- Load delay per collection date: late rows (over 15 minutes), rows loaded on a later date, worst delay.
SELECT CAST(timezone('UTC', collected_at) AS DATE) AS collected_date,
       count(*)::BIGINT AS snapshot_count,
       count(*) FILTER (WHERE epoch_us(inserted_at) - epoch_us(collected_at) > 900000000)::BIGINT AS late_count,
       count(*) FILTER (WHERE CAST(timezone('UTC', inserted_at) AS DATE) > CAST(timezone('UTC', collected_at) AS DATE))::BIGINT AS loaded_later_day_count,
       max(CASE WHEN epoch_us(inserted_at) >= epoch_us(collected_at)
                THEN (epoch_us(inserted_at) - epoch_us(collected_at)) // 1000000
                ELSE -((epoch_us(collected_at) - epoch_us(inserted_at)) // 1000000) END)::BIGINT AS max_delay_seconds
FROM station_snapshots GROUP BY 1
