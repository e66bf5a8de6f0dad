WITH v AS (SELECT 'bus' AS service_type, "Bus_Number" AS vehicle, "Date", "Min Delay" FROM bus_delays
           UNION ALL SELECT 'streetcar', "Strcar_Number", "Date", "Min Delay" FROM streetcar_delays
           UNION ALL SELECT 'subway', "Train_Num", "Date", "Min Delay" FROM subway_delays_undecoded)
SELECT service_type, vehicle, count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay,
       min("Date") AS first_date, max("Date") AS last_date
FROM v WHERE vehicle IS NOT NULL AND vehicle <> 0 GROUP BY ALL
