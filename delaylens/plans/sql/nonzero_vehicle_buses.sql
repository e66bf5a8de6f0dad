SELECT count(*) FILTER (WHERE "Bus_Number" <> 0) AS known_vehicle_rows, count(*) AS all_rows FROM bus_delays
