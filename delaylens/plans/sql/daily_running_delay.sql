WITH d AS (SELECT service_type, "Date", CAST(coalesce(sum("Min Delay"), 0) AS BIGINT) AS day_delay
           FROM all_delays WHERE "Date" IS NOT NULL GROUP BY ALL)
SELECT service_type, "Date", day_delay,
       CAST(sum(day_delay) OVER (PARTITION BY service_type, year("Date") ORDER BY "Date"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_delay
FROM d
