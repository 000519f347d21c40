, p AS (SELECT DISTINCT ON (id) * FROM posts),
l AS (SELECT id, unnest(range(len(entities.urls))) AS i, entities.urls AS urls FROM p)
SELECT id AS post_id, CAST(i AS INTEGER) AS position, urls[i + 1].url AS url, urls[i + 1].expanded_url AS expanded_url,
  urls[i + 1].indices[1] AS start_index, urls[i + 1].indices[2] AS end_index
FROM l
