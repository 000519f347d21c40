, d AS (SELECT service, CAST(duration AS DOUBLE) AS v FROM clean_rides WHERE duration IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM d),
s AS (
  SELECT service, count(*) AS n, stddev_samp(v) * power(count(*), -0.2) AS h FROM d
  GROUP BY service HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
g AS (SELECT CAST(i AS INTEGER) AS point, lo + (i - 1) * ((hi - lo) / 99) AS x FROM range(1, 101) t(i), b)
SELECT s.service, g.point, g.x,
  avg(exp(-power((g.x - d.v) / s.h, 2) / 2) / (s.h * sqrt(2 * pi()))) AS density
FROM s JOIN d ON d.service = s.service CROSS JOIN g
GROUP BY s.service, g.point, g.x
