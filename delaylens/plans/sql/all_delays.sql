SELECT * FROM all_delays
