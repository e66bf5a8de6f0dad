SELECT CAST(date_trunc('month', "Date") AS DATE) AS month,
       count(*) FILTER (WHERE service_type = 'bus') AS bus,
       count(*) FILTER (WHERE service_type = 'streetcar') AS streetcar,
       count(*) FILTER (WHERE service_type = 'subway') AS subway
FROM all_delays WHERE "Date" IS NOT NULL GROUP BY ALL
