SELECT * FROM clean_rides
