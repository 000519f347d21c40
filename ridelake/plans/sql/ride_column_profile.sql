, joined_all AS (
SELECT j.*, dd.median_income AS driver_median_income, rd.median_income AS rider_median_income,
  w."Max_TemperatureF", w."Mean_TemperatureF", w."Min_TemperatureF", w."Max_Dew_PointF",
  w."MeanDew_PointF", w."Min_DewpointF", w."Max_Humidity", w."Mean_Humidity", w."Min_Humidity",
  w."Max_Sea_Level_PressureIn", w."Mean_Sea_Level_PressureIn", w."Min_Sea_Level_PressureIn",
  w."Max_VisibilityMiles", w."Mean_VisibilityMiles", w."Min_VisibilityMiles",
  w."Max_Wind_SpeedMPH", w."Mean_Wind_SpeedMPH", w."Max_Gust_SpeedMPH",
  CASE WHEN w."PrecipitationIn" = 'T' THEN CAST(0 AS DECIMAL(4, 2))
       ELSE TRY_CAST(w."PrecipitationIn" AS DECIMAL(4, 2)) END AS "PrecipitationIn",
  w."CloudCover", w."Events", w."WindDirDegrees"
FROM joined j
LEFT JOIN demographics dd ON dd.block_group = substr(j.driver_home_block, 1, 12)
LEFT JOIN demographics rd ON rd.block_group = substr(j.rider_home_block, 1, 12)
LEFT JOIN weather w ON w."Date" = CAST(j.date_time AS DATE)
)
  SELECT 'ride_id' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("ride_id") AS missing,
    count(DISTINCT "ride_id") + CASE WHEN count(*) > count("ride_id") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_id' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("driver_id") AS missing,
    count(DISTINCT "driver_id") + CASE WHEN count(*) > count("driver_id") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_id' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("rider_id") AS missing,
    count(DISTINCT "rider_id") + CASE WHEN count(*) > count("rider_id") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'date_time' AS "column", 'timestamp' AS data_type, count(*) AS rows, count(*) - count("date_time") AS missing,
    count(DISTINCT "date_time") + CASE WHEN count(*) > count("date_time") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'utc_offset' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("utc_offset") AS missing,
    count(DISTINCT "utc_offset") + CASE WHEN count(*) > count("utc_offset") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'service' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("service") AS missing,
    count(DISTINCT "service") + CASE WHEN count(*) > count("service") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'origin_lat' AS "column", 'decimal(9,6)' AS data_type, count(*) AS rows, count(*) - count("origin_lat") AS missing,
    count(DISTINCT "origin_lat") + CASE WHEN count(*) > count("origin_lat") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'origin_lon' AS "column", 'decimal(9,6)' AS data_type, count(*) AS rows, count(*) - count("origin_lon") AS missing,
    count(DISTINCT "origin_lon") + CASE WHEN count(*) > count("origin_lon") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'dest_lat' AS "column", 'decimal(9,6)' AS data_type, count(*) AS rows, count(*) - count("dest_lat") AS missing,
    count(DISTINCT "dest_lat") + CASE WHEN count(*) > count("dest_lat") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'dest_lon' AS "column", 'decimal(9,6)' AS data_type, count(*) AS rows, count(*) - count("dest_lon") AS missing,
    count(DISTINCT "dest_lon") + CASE WHEN count(*) > count("dest_lon") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'distance' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("distance") AS missing,
    count(DISTINCT "distance") + CASE WHEN count(*) > count("distance") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'duration' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("duration") AS missing,
    count(DISTINCT "duration") + CASE WHEN count(*) > count("duration") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'cancelled' AS "column", 'boolean' AS data_type, count(*) AS rows, count(*) - count("cancelled") AS missing,
    count(DISTINCT "cancelled") + CASE WHEN count(*) > count("cancelled") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'star_rating' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("star_rating") AS missing,
    count(DISTINCT "star_rating") + CASE WHEN count(*) > count("star_rating") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_birth_date' AS "column", 'date' AS data_type, count(*) AS rows, count(*) - count("driver_birth_date") AS missing,
    count(DISTINCT "driver_birth_date") + CASE WHEN count(*) > count("driver_birth_date") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_start_date' AS "column", 'date' AS data_type, count(*) AS rows, count(*) - count("driver_start_date") AS missing,
    count(DISTINCT "driver_start_date") + CASE WHEN count(*) > count("driver_start_date") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_first_name' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("driver_first_name") AS missing,
    count(DISTINCT "driver_first_name") + CASE WHEN count(*) > count("driver_first_name") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_last_name' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("driver_last_name") AS missing,
    count(DISTINCT "driver_last_name") + CASE WHEN count(*) > count("driver_last_name") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_gender' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("driver_gender") AS missing,
    count(DISTINCT "driver_gender") + CASE WHEN count(*) > count("driver_gender") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_ethnicity' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("driver_ethnicity") AS missing,
    count(DISTINCT "driver_ethnicity") + CASE WHEN count(*) > count("driver_ethnicity") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_student' AS "column", 'boolean' AS data_type, count(*) AS rows, count(*) - count("driver_student") AS missing,
    count(DISTINCT "driver_student") + CASE WHEN count(*) > count("driver_student") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_home_block' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("driver_home_block") AS missing,
    count(DISTINCT "driver_home_block") + CASE WHEN count(*) > count("driver_home_block") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_home_lat' AS "column", 'decimal(9,6)' AS data_type, count(*) AS rows, count(*) - count("driver_home_lat") AS missing,
    count(DISTINCT "driver_home_lat") + CASE WHEN count(*) > count("driver_home_lat") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_home_lon' AS "column", 'decimal(9,6)' AS data_type, count(*) AS rows, count(*) - count("driver_home_lon") AS missing,
    count(DISTINCT "driver_home_lon") + CASE WHEN count(*) > count("driver_home_lon") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'vehicle_make' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("vehicle_make") AS missing,
    count(DISTINCT "vehicle_make") + CASE WHEN count(*) > count("vehicle_make") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'vehicle_model' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("vehicle_model") AS missing,
    count(DISTINCT "vehicle_model") + CASE WHEN count(*) > count("vehicle_model") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'vehicle_year' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("vehicle_year") AS missing,
    count(DISTINCT "vehicle_year") + CASE WHEN count(*) > count("vehicle_year") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'vehicle_color' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("vehicle_color") AS missing,
    count(DISTINCT "vehicle_color") + CASE WHEN count(*) > count("vehicle_color") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'vehicle_grand' AS "column", 'boolean' AS data_type, count(*) AS rows, count(*) - count("vehicle_grand") AS missing,
    count(DISTINCT "vehicle_grand") + CASE WHEN count(*) > count("vehicle_grand") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'vehicle_noir' AS "column", 'boolean' AS data_type, count(*) AS rows, count(*) - count("vehicle_noir") AS missing,
    count(DISTINCT "vehicle_noir") + CASE WHEN count(*) > count("vehicle_noir") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'vehicle_elite' AS "column", 'boolean' AS data_type, count(*) AS rows, count(*) - count("vehicle_elite") AS missing,
    count(DISTINCT "vehicle_elite") + CASE WHEN count(*) > count("vehicle_elite") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_rides' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("driver_rides") AS missing,
    count(DISTINCT "driver_rides") + CASE WHEN count(*) > count("driver_rides") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_stars' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("driver_stars") AS missing,
    count(DISTINCT "driver_stars") + CASE WHEN count(*) > count("driver_stars") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_birth_date' AS "column", 'date' AS data_type, count(*) AS rows, count(*) - count("rider_birth_date") AS missing,
    count(DISTINCT "rider_birth_date") + CASE WHEN count(*) > count("rider_birth_date") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_start_date' AS "column", 'date' AS data_type, count(*) AS rows, count(*) - count("rider_start_date") AS missing,
    count(DISTINCT "rider_start_date") + CASE WHEN count(*) > count("rider_start_date") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_first_name' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("rider_first_name") AS missing,
    count(DISTINCT "rider_first_name") + CASE WHEN count(*) > count("rider_first_name") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_last_name' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("rider_last_name") AS missing,
    count(DISTINCT "rider_last_name") + CASE WHEN count(*) > count("rider_last_name") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_gender' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("rider_gender") AS missing,
    count(DISTINCT "rider_gender") + CASE WHEN count(*) > count("rider_gender") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_ethnicity' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("rider_ethnicity") AS missing,
    count(DISTINCT "rider_ethnicity") + CASE WHEN count(*) > count("rider_ethnicity") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_student' AS "column", 'boolean' AS data_type, count(*) AS rows, count(*) - count("rider_student") AS missing,
    count(DISTINCT "rider_student") + CASE WHEN count(*) > count("rider_student") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_home_block' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("rider_home_block") AS missing,
    count(DISTINCT "rider_home_block") + CASE WHEN count(*) > count("rider_home_block") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_home_lat' AS "column", 'decimal(9,6)' AS data_type, count(*) AS rows, count(*) - count("rider_home_lat") AS missing,
    count(DISTINCT "rider_home_lat") + CASE WHEN count(*) > count("rider_home_lat") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_home_lon' AS "column", 'decimal(9,6)' AS data_type, count(*) AS rows, count(*) - count("rider_home_lon") AS missing,
    count(DISTINCT "rider_home_lon") + CASE WHEN count(*) > count("rider_home_lon") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_work_lat' AS "column", 'decimal(9,6)' AS data_type, count(*) AS rows, count(*) - count("rider_work_lat") AS missing,
    count(DISTINCT "rider_work_lat") + CASE WHEN count(*) > count("rider_work_lat") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_work_lon' AS "column", 'decimal(9,6)' AS data_type, count(*) AS rows, count(*) - count("rider_work_lon") AS missing,
    count(DISTINCT "rider_work_lon") + CASE WHEN count(*) > count("rider_work_lon") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'review' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("review") AS missing,
    count(DISTINCT "review") + CASE WHEN count(*) > count("review") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'driver_median_income' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("driver_median_income") AS missing,
    count(DISTINCT "driver_median_income") + CASE WHEN count(*) > count("driver_median_income") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'rider_median_income' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("rider_median_income") AS missing,
    count(DISTINCT "rider_median_income") + CASE WHEN count(*) > count("rider_median_income") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Max_TemperatureF' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Max_TemperatureF") AS missing,
    count(DISTINCT "Max_TemperatureF") + CASE WHEN count(*) > count("Max_TemperatureF") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Mean_TemperatureF' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Mean_TemperatureF") AS missing,
    count(DISTINCT "Mean_TemperatureF") + CASE WHEN count(*) > count("Mean_TemperatureF") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Min_TemperatureF' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Min_TemperatureF") AS missing,
    count(DISTINCT "Min_TemperatureF") + CASE WHEN count(*) > count("Min_TemperatureF") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Max_Dew_PointF' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Max_Dew_PointF") AS missing,
    count(DISTINCT "Max_Dew_PointF") + CASE WHEN count(*) > count("Max_Dew_PointF") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'MeanDew_PointF' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("MeanDew_PointF") AS missing,
    count(DISTINCT "MeanDew_PointF") + CASE WHEN count(*) > count("MeanDew_PointF") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Min_DewpointF' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Min_DewpointF") AS missing,
    count(DISTINCT "Min_DewpointF") + CASE WHEN count(*) > count("Min_DewpointF") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Max_Humidity' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Max_Humidity") AS missing,
    count(DISTINCT "Max_Humidity") + CASE WHEN count(*) > count("Max_Humidity") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Mean_Humidity' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Mean_Humidity") AS missing,
    count(DISTINCT "Mean_Humidity") + CASE WHEN count(*) > count("Mean_Humidity") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Min_Humidity' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Min_Humidity") AS missing,
    count(DISTINCT "Min_Humidity") + CASE WHEN count(*) > count("Min_Humidity") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Max_Sea_Level_PressureIn' AS "column", 'decimal(4,2)' AS data_type, count(*) AS rows, count(*) - count("Max_Sea_Level_PressureIn") AS missing,
    count(DISTINCT "Max_Sea_Level_PressureIn") + CASE WHEN count(*) > count("Max_Sea_Level_PressureIn") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Mean_Sea_Level_PressureIn' AS "column", 'decimal(4,2)' AS data_type, count(*) AS rows, count(*) - count("Mean_Sea_Level_PressureIn") AS missing,
    count(DISTINCT "Mean_Sea_Level_PressureIn") + CASE WHEN count(*) > count("Mean_Sea_Level_PressureIn") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Min_Sea_Level_PressureIn' AS "column", 'decimal(4,2)' AS data_type, count(*) AS rows, count(*) - count("Min_Sea_Level_PressureIn") AS missing,
    count(DISTINCT "Min_Sea_Level_PressureIn") + CASE WHEN count(*) > count("Min_Sea_Level_PressureIn") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Max_VisibilityMiles' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Max_VisibilityMiles") AS missing,
    count(DISTINCT "Max_VisibilityMiles") + CASE WHEN count(*) > count("Max_VisibilityMiles") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Mean_VisibilityMiles' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Mean_VisibilityMiles") AS missing,
    count(DISTINCT "Mean_VisibilityMiles") + CASE WHEN count(*) > count("Mean_VisibilityMiles") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Min_VisibilityMiles' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Min_VisibilityMiles") AS missing,
    count(DISTINCT "Min_VisibilityMiles") + CASE WHEN count(*) > count("Min_VisibilityMiles") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Max_Wind_SpeedMPH' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Max_Wind_SpeedMPH") AS missing,
    count(DISTINCT "Max_Wind_SpeedMPH") + CASE WHEN count(*) > count("Max_Wind_SpeedMPH") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Mean_Wind_SpeedMPH' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Mean_Wind_SpeedMPH") AS missing,
    count(DISTINCT "Mean_Wind_SpeedMPH") + CASE WHEN count(*) > count("Mean_Wind_SpeedMPH") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Max_Gust_SpeedMPH' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("Max_Gust_SpeedMPH") AS missing,
    count(DISTINCT "Max_Gust_SpeedMPH") + CASE WHEN count(*) > count("Max_Gust_SpeedMPH") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'PrecipitationIn' AS "column", 'decimal(4,2)' AS data_type, count(*) AS rows, count(*) - count("PrecipitationIn") AS missing,
    count(DISTINCT "PrecipitationIn") + CASE WHEN count(*) > count("PrecipitationIn") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'CloudCover' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("CloudCover") AS missing,
    count(DISTINCT "CloudCover") + CASE WHEN count(*) > count("CloudCover") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'Events' AS "column", 'string' AS data_type, count(*) AS rows, count(*) - count("Events") AS missing,
    count(DISTINCT "Events") + CASE WHEN count(*) > count("Events") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
UNION ALL
  SELECT 'WindDirDegrees' AS "column", 'int' AS data_type, count(*) AS rows, count(*) - count("WindDirDegrees") AS missing,
    count(DISTINCT "WindDirDegrees") + CASE WHEN count(*) > count("WindDirDegrees") THEN 1 ELSE 0 END AS distinct_values FROM joined_all
