, j AS (SELECT * FROM joined WHERE NOT cancelled AND star_rating IS NOT NULL),
long AS (
  SELECT 'service' AS feature, service AS value, star_rating FROM j
  UNION ALL SELECT 'vehicle_color', vehicle_color, star_rating FROM j
  UNION ALL SELECT 'vehicle_year', CAST(vehicle_year AS VARCHAR), star_rating FROM j
  UNION ALL SELECT 'reviewed', CASE WHEN review IS NOT NULL THEN 'true' ELSE 'false' END, star_rating FROM j
)
SELECT feature, value, count(*) AS rides, avg(CASE WHEN star_rating = 5 THEN 1.0 ELSE 0.0 END) AS five_star_share
FROM long GROUP BY 1, 2
