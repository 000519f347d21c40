, j AS (SELECT CAST(distance AS DOUBLE) AS distance, CAST(duration AS DOUBLE) AS duration,
               CAST(star_rating AS DOUBLE) AS star_rating, CAST(vehicle_year AS DOUBLE) AS vehicle_year FROM joined),
pairs AS (
  SELECT a.x, b.y FROM (VALUES ('distance'), ('duration'), ('star_rating'), ('vehicle_year')) a(x),
    (VALUES ('distance'), ('duration'), ('star_rating'), ('vehicle_year')) b(y)
),
long AS (
  SELECT p.x, p.y,
    CASE p.x WHEN 'distance' THEN j.distance WHEN 'duration' THEN j.duration WHEN 'star_rating' THEN j.star_rating ELSE j.vehicle_year END AS xv,
    CASE p.y WHEN 'distance' THEN j.distance WHEN 'duration' THEN j.duration WHEN 'star_rating' THEN j.star_rating ELSE j.vehicle_year END AS yv
  FROM pairs p, j
)
SELECT x, y,
  CASE WHEN count(xv) FILTER (WHERE yv IS NOT NULL) >= 2
        AND var_pop(xv) FILTER (WHERE yv IS NOT NULL) > 0 AND var_pop(yv) FILTER (WHERE xv IS NOT NULL) > 0
       THEN CASE WHEN x = y THEN 1.0 ELSE corr(xv, yv) END END AS corr
FROM long GROUP BY x, y
