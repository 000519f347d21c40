SELECT id AS driver_id, upper(trim(vehicle_make)) AS make_norm,
  first_name || ' ' || last_name AS full_name,
  concat_ws(' ', first_name, last_name, vehicle_color) AS label,
  substr(home_block, 1, 12) AS block_group
FROM clean_drivers
