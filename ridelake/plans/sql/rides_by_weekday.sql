SELECT CAST((dayofweek(date_time) + 6) % 7 AS INTEGER) AS weekday,
  CAST(dayofweek(date_time) + 1 AS INTEGER) AS weekday_sun1, count(*) AS rides
FROM clean_rides GROUP BY 1, 2
