SELECT * FROM clean_riders
