, heard AS (
  SELECT "user", artist, playcount,
    CAST(timezone('UTC', try_strptime(regexp_extract(value, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z')) AS TIMESTAMP) AS ts
  FROM listens WHERE artist IS NOT NULL AND playcount IS NOT NULL AND "user" IS NOT NULL
)
, marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts) > INTERVAL 30 MINUTE, true) AS begins
  FROM heard WHERE ts IS NOT NULL
)
, numbered AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY "user" ORDER BY ts) AS session FROM marked)
SELECT "user" AS user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS listens,
  CAST(sum(playcount) AS BIGINT) AS plays, count(DISTINCT artist) AS artists
FROM numbered GROUP BY "user", session
