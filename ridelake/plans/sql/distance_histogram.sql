, d AS (SELECT service, CAST(distance AS DOUBLE) AS v FROM clean_rides WHERE distance IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi, CASE WHEN max(v) > min(v) THEN (max(v) - min(v)) / 20 ELSE 1.0 END AS w FROM d),
c AS (
  SELECT service, CAST(least(floor((v - lo) / w) + 1, 20) AS INTEGER) AS bin, count(*) AS rides
  FROM d, b GROUP BY 1, 2
)
SELECT service, bin, lo + (bin - 1) * w AS lo, lo + bin * w AS hi, rides,
  rides / (sum(rides) OVER (PARTITION BY service) * w) AS density
FROM c, b
