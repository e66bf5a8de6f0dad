WITH m AS (SELECT service_type, CAST(date_trunc('month', "Date") AS DATE) AS month, count(*) AS incidents
           FROM all_delays WHERE "Date" IS NOT NULL GROUP BY ALL)
SELECT a.service_type, a.month, a.incidents, p.incidents AS prior_incidents,
       a.incidents - p.incidents AS change,
       CAST(a.incidents - p.incidents AS DOUBLE) / p.incidents AS change_ratio
FROM m a LEFT JOIN m p ON p.service_type = a.service_type
  AND p.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
