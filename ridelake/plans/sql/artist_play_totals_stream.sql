SELECT artist, CAST(sum(playcount) AS BIGINT) AS total_plays, count(*) AS listens,
  count(DISTINCT "user") AS listeners
FROM listens WHERE artist IS NOT NULL AND playcount IS NOT NULL GROUP BY artist
