SELECT CAST(row_number() OVER (ORDER BY edits, vehicle_make) AS INTEGER) AS rank, vehicle_make, edits
FROM (SELECT DISTINCT vehicle_make, CAST(levenshtein(vehicle_make, 'Corvin') AS INTEGER) AS edits
      FROM clean_drivers WHERE vehicle_make IS NOT NULL)
ORDER BY edits, vehicle_make LIMIT 5
