, daily AS (
  SELECT CAST(date_time AS DATE) AS day, count(*) AS rides, count(*) FILTER (WHERE cancelled) AS cancelled,
    avg(star_rating) AS mean_rating
  FROM clean_rides WHERE date_time IS NOT NULL GROUP BY 1
)
SELECT d.day, d.rides, d.cancelled, d.mean_rating,
  CASE WHEN w."PrecipitationIn" = 'T' THEN CAST(0 AS DECIMAL(4, 2)) ELSE TRY_CAST(w."PrecipitationIn" AS DECIMAL(4, 2)) END AS precipitation,
  w."Mean_TemperatureF" AS mean_temp_f, w."Events" AS events
FROM daily d LEFT JOIN weather w ON w."Date" = d.day
