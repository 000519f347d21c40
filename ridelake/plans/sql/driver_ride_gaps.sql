SELECT driver_id, count(*) AS rides, avg(gap) AS mean_days
FROM (
  SELECT driver_id,
    date_diff('day', lag(CAST(date_time AS DATE)) OVER (PARTITION BY driver_id ORDER BY date_time, id),
              CAST(date_time AS DATE)) AS gap
  FROM clean_rides WHERE date_time IS NOT NULL
) GROUP BY driver_id
