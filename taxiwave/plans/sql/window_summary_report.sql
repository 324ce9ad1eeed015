SELECT window_start, count(*) AS locations, CAST(sum(num_trips) AS BIGINT) AS total_trips,
       CAST(round(sum(CAST(total_revenue AS DECIMAL(30,10))), 2) AS DECIMAL(38,2)) AS revenue
FROM zone_revenue_hourly GROUP BY 1 ORDER BY 1
