, parts AS (
  SELECT regexp_extract(value,
    '\A([^ "]+) - - \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ "]+) ([^ "]+) [^ "]+" ([0-9]+) ([0-9]+) "([^"]*)" "([^"]*)" "USER=([0-9]+)"\z',
    ['ip', 'ts', 'method', 'target', 'status', 'bytes', 'referer', 'agent', 'user']) AS p
  FROM access_log
)
, typed AS (
  SELECT p.ip AS client_ip, CAST(timezone('UTC', try_strptime(p.ts, '%d/%b/%Y:%H:%M:%S %z')) AS TIMESTAMP) AS logged_at,
    p.method, split_part(p.target, '?', 1) AS path,
    CASE WHEN contains(p.target, '?') THEN substr(p.target, instr(p.target, '?') + 1) END AS query_string,
    TRY_CAST(p.status AS INTEGER) AS status, TRY_CAST(p.bytes AS BIGINT) AS bytes,
    nullif(p.referer, '-') AS referer, nullif(p.agent, '-') AS agent, TRY_CAST(p.user AS BIGINT) AS user_id
  FROM parts
)
SELECT * FROM typed WHERE logged_at IS NOT NULL AND status IS NOT NULL AND bytes IS NOT NULL AND user_id IS NOT NULL
