SELECT service,
  quantile_cont(CAST(distance AS DOUBLE), 0.25) AS p25,
  quantile_cont(CAST(distance AS DOUBLE), 0.5) AS p50,
  quantile_cont(CAST(distance AS DOUBLE), 0.75) AS p75
FROM clean_rides WHERE distance IS NOT NULL GROUP BY service
