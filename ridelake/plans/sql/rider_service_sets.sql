SELECT rider_id, list_sort(list_distinct(list(service))) AS services,
  list_sort(list(service)) AS service_list,
  CAST(len(list_distinct(list(service))) AS INTEGER) AS n_services,
  list_contains(list(service), 'Noir') AS used_noir
FROM clean_rides GROUP BY rider_id
