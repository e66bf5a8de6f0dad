WITH b AS (
  SELECT service_type, "Min Delay",
         CASE WHEN "Min Delay" <= 0 THEN '0' WHEN "Min Delay" <= 10 THEN '1-10'
              WHEN "Min Delay" <= 30 THEN '11-30' WHEN "Min Delay" <= 60 THEN '31-60'
              WHEN "Min Delay" IS NOT NULL THEN 'over 60' END AS band
  FROM all_delays),
per AS (SELECT service_type, band, count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay
        FROM b GROUP BY ALL)
SELECT *, incidents / sum(incidents) OVER (PARTITION BY service_type) AS incident_share FROM per
