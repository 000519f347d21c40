SELECT id AS ride_id, star_rating = 5 AS five_star, (star_rating = 5) AND (NOT cancelled) AS rated_and_reviewable
FROM clean_rides
