SELECT * FROM road_delays
