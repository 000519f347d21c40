SELECT id AS driver_id, CAST(pos AS INTEGER) AS pos, attribute, value, 4 AS entries FROM (
  SELECT id, 0 AS pos, 'make' AS attribute, vehicle_make AS value FROM clean_drivers
  UNION ALL SELECT id, 1, 'model', vehicle_model FROM clean_drivers
  UNION ALL SELECT id, 2, 'color', vehicle_color FROM clean_drivers
  UNION ALL SELECT id, 3, 'year', CAST(vehicle_year AS VARCHAR) FROM clean_drivers
)
