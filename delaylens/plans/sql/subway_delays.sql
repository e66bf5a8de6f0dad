SELECT * FROM subway_delays
