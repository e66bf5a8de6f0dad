SELECT * FROM delay_code_lookup
