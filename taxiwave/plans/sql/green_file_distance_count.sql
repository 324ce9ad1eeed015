SELECT count(*) AS total, count(*) FILTER (WHERE trip_distance > 5.0 AND NOT isnan(trip_distance)) AS matched
FROM green_trips
