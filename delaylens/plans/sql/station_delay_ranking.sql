WITH g AS (SELECT "Station", count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay
           FROM subway_delays WHERE "Station" IS NOT NULL GROUP BY "Station"),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_delay DESC NULLS LAST, incidents DESC,
                                        "Station" COLLATE C ASC) AS INTEGER) AS rank FROM g)
SELECT rank, "Station", incidents, total_delay FROM r WHERE rank <= 10
