SELECT CAST(date_trunc('month', "Date") AS DATE) AS month, "Code_Description", count(*) AS incidents,
       CAST(sum("Min Delay") AS BIGINT) AS total_delay, count(DISTINCT "Delay_Code") AS codes
FROM subway_delays GROUP BY ALL
