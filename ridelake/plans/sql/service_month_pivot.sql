SELECT CAST(date_trunc('month', date_time) AS DATE) AS month,
  nullif(count(*) FILTER (WHERE service = 'Car'), 0) AS "Car_rides",
  avg(star_rating) FILTER (WHERE service = 'Car') AS "Car_rating",
  nullif(count(*) FILTER (WHERE service = 'Noir'), 0) AS "Noir_rides",
  avg(star_rating) FILTER (WHERE service = 'Noir') AS "Noir_rating",
  nullif(count(*) FILTER (WHERE service = 'Grand'), 0) AS "Grand_rides",
  avg(star_rating) FILTER (WHERE service = 'Grand') AS "Grand_rating",
  nullif(count(*) FILTER (WHERE service = 'Elite'), 0) AS "Elite_rides",
  avg(star_rating) FILTER (WHERE service = 'Elite') AS "Elite_rating"
FROM clean_rides GROUP BY 1
