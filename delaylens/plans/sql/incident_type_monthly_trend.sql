SELECT service_type, CAST(date_trunc('month', "Date") AS DATE) AS month, "Incident",
       count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay
FROM road_delays GROUP BY ALL
