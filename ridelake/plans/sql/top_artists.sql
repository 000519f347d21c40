, totals AS (
  SELECT artist, CAST(sum(playcount) AS BIGINT) AS total_plays, count(DISTINCT "user") AS listeners
  FROM listens WHERE artist IS NOT NULL AND playcount IS NOT NULL GROUP BY artist
)
SELECT CAST(row_number() OVER (ORDER BY total_plays DESC, artist) AS INTEGER) AS rank, artist, total_plays, listeners
FROM totals ORDER BY total_plays DESC, artist LIMIT 20
