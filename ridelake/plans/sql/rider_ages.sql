SELECT id AS rider_id,
  CAST(date_diff('year', birth_date, DATE '2026-12-31') - CASE WHEN (month(birth_date), day(birth_date)) > (12, 31) THEN 1 ELSE 0 END AS INTEGER) AS age,
  CAST(date_diff('day', start_date, DATE '2026-12-31') AS INTEGER) AS tenure_days
FROM clean_riders
