SELECT * FROM streetcar_delays
