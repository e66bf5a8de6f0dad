SELECT service_type, "Day", count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay,
       avg("Min Delay") AS mean_delay
FROM all_delays GROUP BY ALL
