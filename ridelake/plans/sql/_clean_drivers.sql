SELECT id, birth_date, start_date, first_name, last_name, sex AS gender, ethnicity,
  CASE student WHEN 1 THEN true WHEN 0 THEN false END AS student, home_block, home_lat, home_lon,
  vehicle_make, vehicle_model, vehicle_year, vehicle_color,
  CASE vehicle_grand WHEN 1 THEN true WHEN 0 THEN false END AS vehicle_grand,
  CASE vehicle_noir WHEN 1 THEN true WHEN 0 THEN false END AS vehicle_noir,
  CASE vehicle_elite WHEN 1 THEN true WHEN 0 THEN false END AS vehicle_elite, rides, stars
FROM drivers
