SELECT regexp_extract(value, '^.*"(GET.*?)".*$', 1) AS request FROM access_log
