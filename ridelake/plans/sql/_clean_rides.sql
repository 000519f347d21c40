SELECT DISTINCT id, driver_id, rider_id,
  CASE WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
       THEN try_strptime(date_time, '%Y-%m-%d %H:%M') END AS date_time,
  utc_offset, coalesce(service, 'Car') AS service, origin_lat, origin_lon, dest_lat, dest_lon,
  distance, duration,
  CASE cancelled WHEN 1 THEN true WHEN 0 THEN false END AS cancelled, star_rating
FROM rides
