SELECT DISTINCT ride_id, step_id, lat, lon, distance, duration FROM ride_routes
