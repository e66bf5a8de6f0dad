SELECT 'bus_delays_table' AS table_name, count(*) AS row_count FROM bus_delays
UNION ALL SELECT 'subway_delays_table', count(*) FROM subway_delays
UNION ALL SELECT 'streetcar_delays_table', count(*) FROM streetcar_delays
UNION ALL SELECT 'road_delays_table', count(*) FROM road_delays
UNION ALL SELECT 'all_delays_table', count(*) FROM all_delays
