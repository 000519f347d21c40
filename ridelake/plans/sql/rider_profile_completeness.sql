SELECT 'any_missing' AS measure, count(*) FILTER (WHERE gender IS NULL OR ethnicity IS NULL) AS riders FROM clean_riders
UNION ALL SELECT 'all_missing', count(*) FILTER (WHERE gender IS NULL AND ethnicity IS NULL) FROM clean_riders
UNION ALL SELECT 'complete', count(*) FILTER (WHERE gender IS NOT NULL AND ethnicity IS NOT NULL) FROM clean_riders
UNION ALL SELECT 'filled_unknown', count(*) FILTER (WHERE gender IS NULL) FROM clean_riders
UNION ALL SELECT 'distinct_profiles', (SELECT count(*) FROM (SELECT DISTINCT gender, ethnicity FROM clean_riders))
