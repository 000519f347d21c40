SELECT CAST((dayofweek(date_time) + 6) % 7 AS INTEGER) AS weekday, count(*) AS rides
FROM clean_rides GROUP BY 1
