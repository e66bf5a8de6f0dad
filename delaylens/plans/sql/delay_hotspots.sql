WITH g AS (SELECT "Location", count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay,
                  avg("Min Delay") AS mean_delay
           FROM road_delays WHERE "Location" IS NOT NULL GROUP BY "Location"),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_delay DESC NULLS LAST, incidents DESC,
                                        "Location" COLLATE C ASC) AS INTEGER) AS rank FROM g)
SELECT rank, "Location", incidents, total_delay, mean_delay FROM r WHERE rank <= 20
