SELECT strftime(date_time, '%Y-%m') AS ride_month, count(*) AS rides, count(review) AS reviews, CAST(sum(distance) AS BIGINT) AS distance
FROM joined
GROUP BY 1
