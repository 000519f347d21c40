SELECT r.id AS ride_id, r.driver_id, r.rider_id, substr(d.home_block, 1, 12) AS block_group
FROM clean_rides r JOIN clean_drivers d ON d.id = r.driver_id JOIN clean_riders u ON u.id = r.rider_id
WHERE NOT r.cancelled AND substr(d.home_block, 1, 12) = substr(u.home_block, 1, 12)
