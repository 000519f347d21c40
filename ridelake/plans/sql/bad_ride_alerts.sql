SELECT DISTINCT r.id AS ride_id, r.driver_id, r.rider_id, r.date_time, r.star_rating, v.review
FROM clean_rides r JOIN clean_reviews v ON v.ride_id = r.id
WHERE NOT r.cancelled AND r.star_rating <= 2 AND v.review IS NOT NULL
