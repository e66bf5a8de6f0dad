SELECT "Bus_Route", count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay,
       avg("Min Delay") AS mean_delay,
       count(DISTINCT CASE WHEN "Bus_Number" <> 0 THEN "Bus_Number" END) AS vehicles
FROM bus_delays GROUP BY ALL
