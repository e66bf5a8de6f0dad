WITH per AS (
  SELECT service_type, count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay
  FROM all_delays GROUP BY service_type)
SELECT service_type, incidents, incidents / sum(incidents) OVER () AS incident_share, total_delay,
       CASE WHEN sum(total_delay) OVER () <> 0 THEN total_delay / sum(total_delay) OVER () END AS delay_share
FROM per
