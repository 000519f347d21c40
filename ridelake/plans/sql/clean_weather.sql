SELECT * REPLACE (CASE WHEN "PrecipitationIn" = 'T' THEN CAST(0 AS DECIMAL(4, 2))
                       ELSE TRY_CAST("PrecipitationIn" AS DECIMAL(4, 2)) END AS "PrecipitationIn")
FROM weather
