SELECT "Strcar_Route", count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay,
       avg("Min Delay") AS mean_delay,
       count(DISTINCT CASE WHEN "Strcar_Number" <> 0 THEN "Strcar_Number" END) AS vehicles
FROM streetcar_delays GROUP BY ALL
