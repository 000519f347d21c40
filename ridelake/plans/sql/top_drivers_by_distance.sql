SELECT CAST(row_number() OVER (ORDER BY total_distance DESC, driver_id) AS INTEGER) AS rank,
  driver_id, total_distance
FROM (SELECT driver_id, CAST(sum(distance) AS BIGINT) AS total_distance FROM clean_rides
      GROUP BY driver_id HAVING count(distance) > 0)
ORDER BY total_distance DESC, driver_id LIMIT 10
