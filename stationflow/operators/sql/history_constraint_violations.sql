-- Stored snapshots breaking a table rule or a derivation, with their sorted reasons.
WITH d AS (
    SELECT station_code, collected_at FROM station_snapshots
    GROUP BY station_code, collected_at HAVING count(*) > 1
), r AS (
    SELECT s.*, d.station_code IS NOT NULL AS dup,
           (s.bikes_available * 10000) // nullif(s.capacity, 0) AS q,
           (s.bikes_available * 10000) % nullif(s.capacity, 0) AS rem
    FROM station_snapshots s
    LEFT JOIN d ON s.station_code = d.station_code AND s.collected_at = d.collected_at
), c AS (
    SELECT snapshot_id, station_code, collected_at, list_sort(list_filter([
        CASE WHEN station_code IS NULL OR length(station_code) = 0 OR length(station_code) > 10 THEN 'bad_code' END,
        CASE WHEN length(station_name) > 200 THEN 'long_name' END,
        CASE WHEN bikes_available IS NULL OR mechanical_bikes IS NULL OR electric_bikes IS NULL
                  OR docks_available IS NULL OR capacity IS NULL
                  OR least(bikes_available, mechanical_bikes, electric_bikes, docks_available, capacity) < 0
                  OR greatest(bikes_available, mechanical_bikes, electric_bikes, docks_available, capacity) > 32767
             THEN 'bad_count' END,
        CASE WHEN is_installed IS NULL OR is_renting IS NULL OR is_returning IS NULL THEN 'null_flag' END,
        CASE WHEN collected_at IS NULL OR inserted_at IS NULL THEN 'null_time' END,
        CASE WHEN capacity > 0 AND (occupancy_rate IS NULL OR
                  CAST(occupancy_rate * 10000 AS BIGINT) <>
                  q + CASE WHEN 2 * rem > capacity OR (2 * rem = capacity AND q % 2 = 1) THEN 1 ELSE 0 END)
                  THEN 'occupancy_mismatch'
             WHEN coalesce(capacity, 0) <= 0 AND occupancy_rate IS NOT NULL THEN 'occupancy_mismatch' END,
        CASE WHEN is_installed IS NULL OR is_renting IS NULL OR is_returning IS NULL THEN
                  CASE WHEN station_status IS NOT NULL THEN 'status_mismatch' END
             WHEN (CASE WHEN station_status IN ('fermée', 'fermée') THEN 'fermee' ELSE station_status END)
                  IS DISTINCT FROM
                  (CASE WHEN NOT is_installed THEN 'hors_service'
                        WHEN NOT is_renting AND NOT is_returning THEN 'fermee' ELSE 'en_service' END)
             THEN 'status_mismatch' END,
        CASE WHEN dup THEN 'duplicate_key' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM r
)
SELECT snapshot_id, station_code, collected_at, reasons FROM c WHERE len(reasons) > 0
