SELECT service_type, CASE WHEN dayofweek("Date") IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay, avg("Min Delay") AS mean_delay
FROM all_delays WHERE "Date" IS NOT NULL GROUP BY ALL
