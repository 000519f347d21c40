, ordered AS (
  SELECT rider_id, star_rating,
    row_number() OVER (PARTITION BY rider_id ORDER BY date_time, id) AS rn,
    row_number() OVER (PARTITION BY rider_id ORDER BY date_time DESC, id DESC) AS rnd
  FROM clean_rides WHERE date_time IS NOT NULL
), known AS (
  SELECT rider_id, star_rating,
    row_number() OVER (PARTITION BY rider_id ORDER BY date_time, id) AS rn,
    row_number() OVER (PARTITION BY rider_id ORDER BY date_time DESC, id DESC) AS rnd
  FROM clean_rides WHERE date_time IS NOT NULL AND star_rating IS NOT NULL
)
SELECT o.rider_id, o.first_rating, o.last_rating, k.first_known, k.last_known
FROM (SELECT rider_id, max(CASE WHEN rn = 1 THEN star_rating END) AS first_rating,
             max(CASE WHEN rnd = 1 THEN star_rating END) AS last_rating
      FROM ordered GROUP BY rider_id) o
LEFT JOIN (SELECT rider_id, max(CASE WHEN rn = 1 THEN star_rating END) AS first_known,
                  max(CASE WHEN rnd = 1 THEN star_rating END) AS last_known
           FROM known GROUP BY rider_id) k USING (rider_id)
