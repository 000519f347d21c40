, months AS (
  SELECT DISTINCT rider_id, CAST(date_trunc('month', date_time) AS DATE) AS m
  FROM clean_rides WHERE NOT cancelled AND date_time IS NOT NULL AND rider_id IN (SELECT id FROM riders)
)
, cohorts AS (SELECT rider_id, m, min(m) OVER (PARTITION BY rider_id) AS c FROM months)
, sizes AS (SELECT c, count(DISTINCT rider_id) AS n FROM cohorts GROUP BY c)
SELECT c AS cohort_month, CAST(k AS INTEGER) AS months_since, n AS cohort_riders,
  count(rider_id) AS active_riders, count(rider_id) / n AS retention
FROM (SELECT c, n, k, CAST(c + to_months(CAST(k AS INTEGER)) AS DATE) AS m FROM sizes, range(240) t(k)) grid
LEFT JOIN cohorts USING (c, m)
WHERE m <= (SELECT max(m) FROM months)
GROUP BY c, k, n
