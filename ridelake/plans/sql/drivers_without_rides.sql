SELECT id AS driver_id, start_date, vehicle_year FROM clean_drivers d
WHERE NOT EXISTS (SELECT 1 FROM clean_rides r WHERE r.driver_id = d.id)
