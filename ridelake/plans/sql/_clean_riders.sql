SELECT id, birth_date, start_date, first_name, last_name, sex AS gender, ethnicity,
  CASE student WHEN 1 THEN true WHEN 0 THEN false END AS student, home_block, home_lat, home_lon,
  work_lat, work_lon
FROM riders
