SELECT "Location", count(*) AS incidents,
       count(*) FILTER (WHERE service_type = 'bus') AS bus_incidents,
       count(*) FILTER (WHERE service_type = 'streetcar') AS streetcar_incidents,
       CAST(sum("Min Delay") AS BIGINT) AS total_delay, avg("Min Delay") AS mean_delay
FROM road_delays WHERE "Location" IS NOT NULL GROUP BY "Location"
