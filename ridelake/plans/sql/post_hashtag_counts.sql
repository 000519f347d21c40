, p AS (SELECT DISTINCT ON (id) * FROM posts),
t AS (SELECT DISTINCT id, unnest(entities.hashtags) AS hashtag FROM p)
SELECT hashtag, count(*) AS posts FROM t WHERE hashtag IS NOT NULL GROUP BY hashtag
