SELECT rule, count(*) FILTER (ok) AS passed, count(*) FILTER (NOT ok) AS failed, count(*) FILTER (ok IS NULL) AS unknown
FROM (
  SELECT unnest(['time_known', 'rating_in_range', 'completed_has_trip', 'cancelled_has_no_trip', 'service_known']) AS rule,
    unnest([date_time IS NOT NULL, star_rating BETWEEN 1 AND 5, cancelled OR (distance > 0 AND duration > 0),
      NOT cancelled OR (distance IS NULL AND duration IS NULL AND star_rating IS NULL),
      service IN ('Car', 'Noir', 'Grand', 'Elite')]) AS ok
  FROM clean_rides)
GROUP BY rule
