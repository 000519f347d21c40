, t AS (
  SELECT playcount,
    try_strptime(regexp_extract(value, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM listens WHERE artist IS NOT NULL AND playcount IS NOT NULL
)
SELECT CAST(date_trunc('hour', timezone('UTC', ts)) AS TIMESTAMP) AS hour_start, count(*) AS listens,
  CAST(sum(playcount) AS BIGINT) AS plays
FROM t WHERE ts IS NOT NULL GROUP BY 1
