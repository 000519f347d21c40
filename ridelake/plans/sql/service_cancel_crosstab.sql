SELECT coalesce(service, 'null') AS service_cancelled,
  count(*) FILTER (WHERE cancelled = false) AS "false",
  count(*) FILTER (WHERE cancelled = true) AS "true"
FROM clean_rides GROUP BY 1
