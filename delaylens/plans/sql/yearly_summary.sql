SELECT service_type, CAST(year("Date") AS INTEGER) AS year, count(*) AS incidents,
       CAST(sum("Min Delay") AS BIGINT) AS total_delay, avg("Min Delay") AS mean_delay,
       count(DISTINCT "Date") AS active_days
FROM all_delays GROUP BY ALL
