WITH m AS (SELECT DISTINCT service_type, CAST(date_trunc('month', "Date") AS DATE) AS month
           FROM all_delays WHERE "Date" IS NOT NULL),
span AS (SELECT service_type, min(month) AS lo, max(month) AS hi FROM m GROUP BY service_type),
every AS (SELECT service_type, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span)
SELECT e.service_type, e.month FROM every e
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.service_type = e.service_type AND m.month = e.month)
