WITH m AS (SELECT service_type, CAST(date_trunc('month', "Date") AS DATE) AS month, "Min Delay" FROM all_delays)
SELECT 'service_month' AS level, service_type, month, count(*) AS incidents,
       CAST(sum("Min Delay") AS BIGINT) AS total_delay FROM m GROUP BY service_type, month
UNION ALL
SELECT 'service', service_type, NULL, count(*), CAST(sum("Min Delay") AS BIGINT) FROM m GROUP BY service_type
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum("Min Delay") AS BIGINT) FROM m
