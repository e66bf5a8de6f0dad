SELECT service_type, "Direction", count(*) AS rows FROM all_delays GROUP BY ALL
