-- Newest snapshot per station, without its id and load time.
SELECT station_code, station_name, bikes_available, mechanical_bikes, electric_bikes, docks_available,
       capacity, is_installed, is_renting, is_returning, occupancy_rate, station_status,
       latitude, longitude, last_reported, collected_at
FROM (SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY collected_at DESC, snapshot_id DESC) AS rn
      FROM station_snapshots)
WHERE rn = 1
