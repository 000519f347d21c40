, q AS (
  SELECT service,
    quantile_cont(CAST(distance AS DOUBLE), 0.25) AS q1,
    quantile_cont(CAST(distance AS DOUBLE), 0.5) AS median,
    quantile_cont(CAST(distance AS DOUBLE), 0.75) AS q3,
    quantile_cont(CAST(distance AS DOUBLE), 0.01) AS p01,
    quantile_cont(CAST(distance AS DOUBLE), 0.99) AS p99
  FROM clean_rides WHERE distance IS NOT NULL GROUP BY service
)
SELECT q.service, q1, median, q3, q3 - q1 AS iqr,
  min(CAST(distance AS DOUBLE)) FILTER (WHERE distance BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_lo,
  max(CAST(distance AS DOUBLE)) FILTER (WHERE distance BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  count(*) FILTER (WHERE distance < q1 - 1.5 * (q3 - q1) OR distance > q3 + 1.5 * (q3 - q1)) AS outliers,
  p01, p99
FROM q JOIN clean_rides r ON r.service = q.service AND r.distance IS NOT NULL
GROUP BY q.service, q1, median, q3, p01, p99
