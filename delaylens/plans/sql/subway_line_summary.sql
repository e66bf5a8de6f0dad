SELECT "Line", count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay,
       avg("Min Delay") AS mean_delay, count(DISTINCT "Station") AS stations
FROM subway_delays GROUP BY ALL
