SELECT value,
  CASE WHEN regexp_full_match(u, '-?[0-9]+') THEN TRY_CAST(u AS INTEGER) END AS "user",
  CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN TRY_CAST(a AS INTEGER) END AS artist,
  CASE WHEN NOT regexp_full_match(c, '-?[0-9]+') THEN NULL
       WHEN TRY_CAST(c AS INTEGER) IS NULL THEN NULL
       WHEN TRY_CAST(c AS INTEGER) >= 0 THEN TRY_CAST(c AS INTEGER)
       WHEN regexp_full_match(substr(c, 2), '[01]+') AND length(substr(c, 2)) <= 31
         THEN CAST(TRY_CAST('0b' || substr(c, 2) AS BIGINT) AS INTEGER)
  END AS playcount
FROM (
  SELECT value,
    regexp_extract(value, '^.*artist=(.*)&playcount=(.*) HTTP.*USER=(.*)".*', 1) AS a,
    regexp_extract(value, '^.*artist=(.*)&playcount=(.*) HTTP.*USER=(.*)".*', 2) AS c,
    regexp_extract(value, '^.*artist=(.*)&playcount=(.*) HTTP.*USER=(.*)".*', 3) AS u
  FROM access_log WHERE contains(value, '/listen?')
)
