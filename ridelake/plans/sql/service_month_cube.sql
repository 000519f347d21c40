SELECT service, CAST(date_trunc('month', date_time) AS DATE) AS month,
  CAST(grouping(service, CAST(date_trunc('month', date_time) AS DATE)) AS INTEGER) AS level,
  count(*) AS rides, avg(star_rating) AS mean_rating
FROM clean_rides
GROUP BY CUBE (service, CAST(date_trunc('month', date_time) AS DATE))
