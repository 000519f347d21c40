SELECT coalesce(r.id, v.ride_id) AS ride_id, r.id IS NOT NULL AS has_ride, v.ride_id IS NOT NULL AS has_review,
  r.service, CAST(length(v.review) AS INTEGER) AS review_chars
FROM clean_rides r FULL OUTER JOIN clean_reviews v ON v.ride_id = r.id
