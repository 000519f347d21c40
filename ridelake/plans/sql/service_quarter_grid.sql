, grid AS (
  SELECT s.service, q.q FROM (VALUES ('Car'), ('Noir'), ('Grand'), ('Elite')) s(service),
    (VALUES (1), (2), (3), (4)) q(q)
), counts AS (
  SELECT service, quarter(date_time) AS q, count(*) AS rides FROM clean_rides
  WHERE date_time IS NOT NULL AND year(date_time) = 2026 GROUP BY 1, 2
)
SELECT g.service, '2026Q' || CAST(g.q AS VARCHAR) AS period, CAST(coalesce(c.rides, 0) AS BIGINT) AS rides
FROM grid g LEFT JOIN counts c ON c.service = g.service AND c.q = g.q
