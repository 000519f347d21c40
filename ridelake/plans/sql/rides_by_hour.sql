SELECT CAST(hour(date_time) AS INTEGER) AS hour, count(*) AS rides FROM clean_rides GROUP BY 1
