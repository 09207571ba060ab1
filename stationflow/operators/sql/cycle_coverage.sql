-- Stations reporting per collection minute against all stations seen up to that minute.
WITH m AS (
    SELECT timezone('UTC', date_trunc('minute', timezone('UTC', collected_at))) AS minute, station_code
    FROM station_snapshots
), per AS (
    SELECT minute, count(DISTINCT station_code)::BIGINT AS station_count, count(*)::BIGINT AS snapshot_count
    FROM m GROUP BY minute
), firsts AS (SELECT station_code, min(minute) AS first_minute FROM m GROUP BY station_code)
SELECT per.minute, per.station_count, per.snapshot_count,
       (SELECT count(*) FROM firsts WHERE first_minute <= per.minute)::BIGINT AS known_stations,
       (((2000 * per.station_count + (SELECT count(*) FROM firsts WHERE first_minute <= per.minute))
         // (2 * (SELECT count(*) FROM firsts WHERE first_minute <= per.minute)))::DECIMAL(18, 0) * 0.1)::DECIMAL(6, 1) AS coverage_pct
FROM per
