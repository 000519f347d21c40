SELECT CAST(row_number() OVER (ORDER BY completed_rides DESC, rider_id) AS INTEGER) AS rank,
  rider_id, completed_rides
FROM (SELECT rider_id, count(*) AS completed_rides FROM clean_rides WHERE NOT cancelled GROUP BY rider_id)
ORDER BY completed_rides DESC, rider_id LIMIT 10
