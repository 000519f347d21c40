
, t AS (SELECT id, vehicle_make, trim(vehicle_make, ' ' || chr(160) || chr(9) || chr(10) || chr(13)) AS spelling FROM drivers),
s AS (SELECT DISTINCT ON (lower(spelling)) lower(spelling) AS folded, spelling AS standard
      FROM (SELECT spelling, count(*) AS n FROM t WHERE spelling <> '' GROUP BY spelling)
      ORDER BY lower(spelling), n DESC, spelling)
SELECT id AS driver_id, vehicle_make, standard AS make, vehicle_make IS DISTINCT FROM standard AS recoded
FROM t LEFT JOIN s ON lower(t.spelling) = s.folded
