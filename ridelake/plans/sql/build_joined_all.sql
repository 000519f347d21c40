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
