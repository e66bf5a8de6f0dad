WITH c AS (SELECT service_type, "Incident" AS cause, "Min Delay" FROM road_delays
           UNION ALL SELECT 'subway', "Code_Description", "Min Delay" FROM subway_delays),
g AS (SELECT service_type, cause, count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay
      FROM c WHERE cause IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY service_type ORDER BY incidents DESC,
                      total_delay DESC NULLS LAST, cause COLLATE C ASC) AS INTEGER) AS rank FROM g)
SELECT service_type, rank, cause, incidents, total_delay FROM r WHERE rank <= 3
