, p AS (SELECT DISTINCT ON (id) * FROM posts)
SELECT id, entities.urls[1].url AS first_url, entities.urls[1].expanded_url AS first_target,
  CAST(len(entities.urls) AS INTEGER) AS url_count, "user".id AS author_id,
  "user".follower_count AS follower_count
FROM p
