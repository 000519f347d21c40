, b AS (SELECT service, CAST(distance AS DOUBLE) AS x, CAST(duration AS DOUBLE) AS y
        FROM clean_rides WHERE distance IS NOT NULL AND duration IS NOT NULL)
SELECT service, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr,
  CASE WHEN count(*) >= 2 THEN covar_samp(x, y) END AS covar_samp, covar_pop(x, y) AS covar_pop
FROM b GROUP BY ROLLUP (service)
