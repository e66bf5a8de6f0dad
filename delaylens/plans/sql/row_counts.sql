SELECT 'bus_delays' AS table_name, count(*) AS row_count FROM bus_delays
UNION ALL SELECT 'streetcar_delays', count(*) FROM streetcar_delays
UNION ALL SELECT 'delay_code_lookup', count(*) FROM delay_code_lookup
UNION ALL SELECT 'subway_delays', count(*) FROM subway_delays
UNION ALL SELECT 'subway_delays_undecoded', count(*) FROM subway_delays_undecoded
UNION ALL SELECT 'road_delays', count(*) FROM road_delays
UNION ALL SELECT 'all_delays', count(*) FROM all_delays
