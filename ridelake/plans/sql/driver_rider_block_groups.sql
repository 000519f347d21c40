, d AS (SELECT substr(home_block, 1, 12) AS block_group, count(*) AS n FROM clean_drivers GROUP BY 1),
u AS (SELECT substr(home_block, 1, 12) AS block_group, count(*) AS n FROM clean_riders GROUP BY 1)
SELECT coalesce(d.block_group, u.block_group) AS block_group,
  CASE WHEN d.n > 0 AND u.n > 0 THEN 'both' WHEN d.n > 0 THEN 'drivers_only' ELSE 'riders_only' END AS side,
  coalesce(d.n, 0) AS drivers, coalesce(u.n, 0) AS riders
FROM d FULL OUTER JOIN u ON d.block_group = u.block_group
