SELECT * FROM clean_reviews
