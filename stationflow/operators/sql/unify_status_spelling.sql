-- Every stored snapshot once, with the accented closed status written as 'fermee'.
SELECT snapshot_id, station_code, station_name, bikes_available, mechanical_bikes, electric_bikes, docks_available, capacity, is_installed, is_renting, is_returning, occupancy_rate,
       CASE WHEN station_status IN ('fermée', 'fermée') THEN 'fermee' ELSE station_status END AS station_status,
       latitude, longitude, last_reported, collected_at, inserted_at
FROM station_snapshots
