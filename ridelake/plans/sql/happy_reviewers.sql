SELECT id AS rider_id, first_name, last_name
FROM clean_riders u
WHERE EXISTS (SELECT 1 FROM clean_rides r JOIN clean_reviews v ON v.ride_id = r.id
              WHERE r.rider_id = u.id AND NOT r.cancelled AND r.star_rating = 5 AND v.review IS NOT NULL)
