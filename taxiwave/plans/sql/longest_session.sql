SELECT window_start, window_end, PULocationID, num_trips FROM zone_sessions_5m
ORDER BY num_trips DESC NULLS LAST, window_start, window_end, PULocationID NULLS LAST LIMIT 1
