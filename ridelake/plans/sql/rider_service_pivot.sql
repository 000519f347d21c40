SELECT rider_id,
  nullif(count(*) FILTER (WHERE service = 'Car'), 0) AS "Car",
  nullif(count(*) FILTER (WHERE service = 'Elite'), 0) AS "Elite",
  nullif(count(*) FILTER (WHERE service = 'Grand'), 0) AS "Grand",
  nullif(count(*) FILTER (WHERE service = 'Noir'), 0) AS "Noir"
FROM clean_rides GROUP BY rider_id
