SELECT DISTINCT ride_id, review FROM ride_reviews
