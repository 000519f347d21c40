, demand AS (
  SELECT service, CAST(date_time AS DATE) AS d, hour(date_time) AS h, count(*) AS n
  FROM clean_rides WHERE date_time IS NOT NULL GROUP BY ALL
)
, span AS (SELECT min(d) AS first_day, max(d) AS last_day FROM demand)
, grid AS (
  SELECT service, last_day - 27 + CAST(k AS INTEGER) AS d, CAST(h AS INTEGER) AS h, last_day - 27 + CAST(k // 7 * 7 AS INTEGER) AS w, first_day, last_day
  FROM (SELECT DISTINCT service FROM demand), span, range(35) a(k), range(24) b(h)
)
, seen AS (
  SELECT g.service, g.d, g.h, g.w, first_day, last_day, sum(e.n) AS hour_rides,
    sum(e.n) FILTER (date_diff('day', e.d, g.d) % 7 = 0) AS weekday_rides
  FROM grid g LEFT JOIN demand e ON e.service = g.service AND e.h = g.h AND e.d < g.w
  GROUP BY ALL
)
SELECT s.service, s.d AS day, s.h AS hour, CASE WHEN s.d <= last_day THEN coalesce(e.n, 0) END AS rides,
  CASE WHEN w > first_day THEN
    (coalesce(weekday_rides, 0) + 4 * coalesce(hour_rides, 0) / (w - first_day)) / ((s.d - first_day) // 7 + 4) END AS forecast
FROM seen s LEFT JOIN demand e ON e.service = s.service AND e.d = s.d AND e.h = s.h
