SELECT CAST(try_strptime(substr(regexp_extract(value, '\[([^\]]*)\]', 1), 1, 11), '%d/%b/%Y') AS DATE) AS day,
  count(DISTINCT "user") AS listeners_approx
FROM listens
WHERE "user" IS NOT NULL
  AND try_strptime(regexp_extract(value, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
GROUP BY 1
