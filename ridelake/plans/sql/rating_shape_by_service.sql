, m AS (
  SELECT service, CAST(star_rating AS DOUBLE) AS x,
    avg(CAST(star_rating AS DOUBLE)) OVER (PARTITION BY service) AS mu
  FROM clean_rides WHERE star_rating IS NOT NULL
)
SELECT service, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd_samp, var_samp(x) AS var_samp,
  stddev_pop(x) AS sd_pop, var_pop(x) AS var_pop,
  CASE WHEN var_pop(x) > 0 THEN avg(power(x - mu, 3)) / power(var_pop(x), 1.5) END AS skewness,
  CASE WHEN var_pop(x) > 0 THEN avg(power(x - mu, 4)) / power(var_pop(x), 2) - 3 END AS kurtosis
FROM m GROUP BY service
