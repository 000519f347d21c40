SELECT service, count(*) AS n, avg(CAST(star_rating AS DOUBLE)) AS mean,
  CASE WHEN count(*) >= 2 THEN stddev_samp(CAST(star_rating AS DOUBLE)) END AS sd,
  CASE WHEN count(*) >= 2 THEN avg(CAST(star_rating AS DOUBLE)) - 1.96 * stddev_samp(CAST(star_rating AS DOUBLE)) / sqrt(count(*)) END AS lower,
  CASE WHEN count(*) >= 2 THEN avg(CAST(star_rating AS DOUBLE)) + 1.96 * stddev_samp(CAST(star_rating AS DOUBLE)) / sqrt(count(*)) END AS upper
FROM clean_rides WHERE star_rating IS NOT NULL GROUP BY service
