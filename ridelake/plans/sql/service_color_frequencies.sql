, c AS (
  SELECT coalesce(service, 'missing') AS service, coalesce(vehicle_color, 'missing') AS vehicle_color,
    count(*) AS rides
  FROM joined GROUP BY 1, 2
)
SELECT service, vehicle_color, rides, rides / sum(rides) OVER () AS share,
  rides / sum(rides) OVER (PARTITION BY service) AS share_in_service
FROM c
