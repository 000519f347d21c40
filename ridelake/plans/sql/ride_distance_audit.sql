, h AS (
  SELECT distance, 2 * 6372800.0 * asin(least(1.0, sqrt(
    power(sin(radians(CAST(dest_lat AS DOUBLE) - CAST(origin_lat AS DOUBLE)) / 2), 2) +
    cos(radians(CAST(origin_lat AS DOUBLE))) * cos(radians(CAST(dest_lat AS DOUBLE))) *
    power(sin(radians(CAST(dest_lon AS DOUBLE) - CAST(origin_lon AS DOUBLE)) / 2), 2)))) AS straight_m
  FROM clean_rides
)
SELECT CASE WHEN distance IS NOT NULL THEN straight_m > distance END AS exceeds, count(*) AS rides
FROM h GROUP BY 1
