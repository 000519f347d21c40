SELECT id, driver_id, date_time, service, distance, cancelled, star_rating FROM clean_rides
