WITH c AS (SELECT service_type, "Incident" AS cause, "Min Delay" FROM road_delays
           UNION ALL SELECT 'subway', "Code_Description", "Min Delay" FROM subway_delays)
SELECT service_type, cause, count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay,
       avg("Min Delay") AS mean_delay
FROM c GROUP BY ALL
