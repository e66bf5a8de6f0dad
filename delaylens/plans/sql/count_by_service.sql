SELECT service_type, count(*) AS count FROM road_delays GROUP BY service_type
