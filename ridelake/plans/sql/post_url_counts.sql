, p AS (SELECT DISTINCT ON (id) * FROM posts)
SELECT CAST(len(entities.urls) AS INTEGER) AS url_count, count(*) AS posts,
  CAST(sum("user".follower_count) AS BIGINT) AS followers
FROM p GROUP BY 1
