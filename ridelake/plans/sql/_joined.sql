SELECT r.id AS ride_id, r.driver_id, r.rider_id, r.date_time, r.utc_offset, r.service,
  r.origin_lat, r.origin_lon, r.dest_lat, r.dest_lon, r.distance, r.duration, r.cancelled,
  r.star_rating,
  d.birth_date AS driver_birth_date, d.start_date AS driver_start_date,
  d.first_name AS driver_first_name, d.last_name AS driver_last_name, d.gender AS driver_gender,
  d.ethnicity AS driver_ethnicity, d.student AS driver_student, d.home_block AS driver_home_block,
  d.home_lat AS driver_home_lat, d.home_lon AS driver_home_lon, d.vehicle_make, d.vehicle_model,
  d.vehicle_year, d.vehicle_color, d.vehicle_grand, d.vehicle_noir, d.vehicle_elite,
  d.rides AS driver_rides, d.stars AS driver_stars,
  u.birth_date AS rider_birth_date, u.start_date AS rider_start_date,
  u.first_name AS rider_first_name, u.last_name AS rider_last_name, u.gender AS rider_gender,
  u.ethnicity AS rider_ethnicity, u.student AS rider_student, u.home_block AS rider_home_block,
  u.home_lat AS rider_home_lat, u.home_lon AS rider_home_lon, u.work_lat AS rider_work_lat,
  u.work_lon AS rider_work_lon, v.review
FROM clean_rides r
LEFT JOIN clean_drivers d ON d.id = r.driver_id
LEFT JOIN clean_riders u ON u.id = r.rider_id
LEFT JOIN clean_reviews v ON v.ride_id = r.id
