SELECT * FROM bus_delays
