SELECT 'bus_delay_raw' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_rows FROM bus_delay_raw
UNION ALL
SELECT 'bus_delay_raw' AS table_name, 'route' AS column_name, count(*) AS rows, count(*) FILTER (WHERE route IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(route, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM bus_delay_raw
UNION ALL
SELECT 'bus_delay_raw' AS table_name, 'time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(time, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM bus_delay_raw
UNION ALL
SELECT 'bus_delay_raw' AS table_name, 'day' AS column_name, count(*) AS rows, count(*) FILTER (WHERE day IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(day, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM bus_delay_raw
UNION ALL
SELECT 'bus_delay_raw' AS table_name, 'location' AS column_name, count(*) AS rows, count(*) FILTER (WHERE location IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(location, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM bus_delay_raw
UNION ALL
SELECT 'bus_delay_raw' AS table_name, 'incident' AS column_name, count(*) AS rows, count(*) FILTER (WHERE incident IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(incident, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM bus_delay_raw
UNION ALL
SELECT 'bus_delay_raw' AS table_name, 'min_delay' AS column_name, count(*) AS rows, count(*) FILTER (WHERE min_delay IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_rows FROM bus_delay_raw
UNION ALL
SELECT 'bus_delay_raw' AS table_name, 'min_gap' AS column_name, count(*) AS rows, count(*) FILTER (WHERE min_gap IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_rows FROM bus_delay_raw
UNION ALL
SELECT 'bus_delay_raw' AS table_name, 'direction' AS column_name, count(*) AS rows, count(*) FILTER (WHERE direction IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(direction, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM bus_delay_raw
UNION ALL
SELECT 'bus_delay_raw' AS table_name, 'vehicle' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vehicle IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_rows FROM bus_delay_raw
UNION ALL
SELECT 'bus_delay_raw' AS table_name, 'source_file' AS column_name, count(*) AS rows, count(*) FILTER (WHERE source_file IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(source_file, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM bus_delay_raw
UNION ALL
SELECT 'streetcar_delay_raw' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_rows FROM streetcar_delay_raw
UNION ALL
SELECT 'streetcar_delay_raw' AS table_name, 'line' AS column_name, count(*) AS rows, count(*) FILTER (WHERE line IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(line, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM streetcar_delay_raw
UNION ALL
SELECT 'streetcar_delay_raw' AS table_name, 'time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(time, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM streetcar_delay_raw
UNION ALL
SELECT 'streetcar_delay_raw' AS table_name, 'day' AS column_name, count(*) AS rows, count(*) FILTER (WHERE day IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(day, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM streetcar_delay_raw
UNION ALL
SELECT 'streetcar_delay_raw' AS table_name, 'location' AS column_name, count(*) AS rows, count(*) FILTER (WHERE location IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(location, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM streetcar_delay_raw
UNION ALL
SELECT 'streetcar_delay_raw' AS table_name, 'incident' AS column_name, count(*) AS rows, count(*) FILTER (WHERE incident IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(incident, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM streetcar_delay_raw
UNION ALL
SELECT 'streetcar_delay_raw' AS table_name, 'min_delay' AS column_name, count(*) AS rows, count(*) FILTER (WHERE min_delay IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_rows FROM streetcar_delay_raw
UNION ALL
SELECT 'streetcar_delay_raw' AS table_name, 'min_gap' AS column_name, count(*) AS rows, count(*) FILTER (WHERE min_gap IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_rows FROM streetcar_delay_raw
UNION ALL
SELECT 'streetcar_delay_raw' AS table_name, 'bound' AS column_name, count(*) AS rows, count(*) FILTER (WHERE bound IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(bound, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM streetcar_delay_raw
UNION ALL
SELECT 'streetcar_delay_raw' AS table_name, 'vehicle' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vehicle IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_rows FROM streetcar_delay_raw
UNION ALL
SELECT 'streetcar_delay_raw' AS table_name, 'source_file' AS column_name, count(*) AS rows, count(*) FILTER (WHERE source_file IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(source_file, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM streetcar_delay_raw
UNION ALL
SELECT 'subway_delay_raw' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_rows FROM subway_delay_raw
UNION ALL
SELECT 'subway_delay_raw' AS table_name, 'time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(time, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM subway_delay_raw
UNION ALL
SELECT 'subway_delay_raw' AS table_name, 'day' AS column_name, count(*) AS rows, count(*) FILTER (WHERE day IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(day, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM subway_delay_raw
UNION ALL
SELECT 'subway_delay_raw' AS table_name, 'station' AS column_name, count(*) AS rows, count(*) FILTER (WHERE station IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(station, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM subway_delay_raw
UNION ALL
SELECT 'subway_delay_raw' AS table_name, 'code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE code IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(code, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM subway_delay_raw
UNION ALL
SELECT 'subway_delay_raw' AS table_name, 'min_delay' AS column_name, count(*) AS rows, count(*) FILTER (WHERE min_delay IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_rows FROM subway_delay_raw
UNION ALL
SELECT 'subway_delay_raw' AS table_name, 'min_gap' AS column_name, count(*) AS rows, count(*) FILTER (WHERE min_gap IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_rows FROM subway_delay_raw
UNION ALL
SELECT 'subway_delay_raw' AS table_name, 'bound' AS column_name, count(*) AS rows, count(*) FILTER (WHERE bound IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(bound, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM subway_delay_raw
UNION ALL
SELECT 'subway_delay_raw' AS table_name, 'line' AS column_name, count(*) AS rows, count(*) FILTER (WHERE line IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(line, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM subway_delay_raw
UNION ALL
SELECT 'subway_delay_raw' AS table_name, 'vehicle' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vehicle IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_rows FROM subway_delay_raw
UNION ALL
SELECT 'subway_delay_raw' AS table_name, 'source_file' AS column_name, count(*) AS rows, count(*) FILTER (WHERE source_file IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_full_match(source_file, '[ \t\n\x0B\f\r\x{00A0}]*')) AS blank_rows FROM subway_delay_raw
