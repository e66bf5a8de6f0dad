WITH g AS (SELECT CAST(date_trunc('month', "Date") AS DATE) AS month, "Bus_Route", count(*) AS incidents,
                  CAST(sum("Min Delay") AS BIGINT) AS total_delay
           FROM bus_delays WHERE "Date" IS NOT NULL AND "Bus_Route" IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_delay DESC NULLS LAST,
                      incidents DESC, "Bus_Route" ASC) AS INTEGER) AS rank FROM g)
SELECT month, rank, "Bus_Route", incidents, total_delay FROM r WHERE rank <= 3
