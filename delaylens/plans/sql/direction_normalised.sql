WITH d AS (SELECT *, upper(regexp_replace("Direction", '^\s+|\s+$', '', 'g')) AS k FROM all_delays)
SELECT service_type,
       CASE WHEN k IN ('N', 'NB', 'N/B') THEN 'N' WHEN k IN ('S', 'SB', 'S/B') THEN 'S'
            WHEN k IN ('E', 'EB', 'E/B') THEN 'E' WHEN k IN ('W', 'WB', 'W/B') THEN 'W'
            WHEN k IN ('B', 'BW', 'BOTH WAYS') THEN 'B' END AS direction,
       count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay
FROM d GROUP BY ALL
