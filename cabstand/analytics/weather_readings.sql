-- The newest fetch of each borough and hour.
SELECT DISTINCT ON (borough, observed_at) * FROM weather_hours ORDER BY fetched_at DESC
