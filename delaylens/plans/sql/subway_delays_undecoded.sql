SELECT * FROM subway_delays_undecoded
