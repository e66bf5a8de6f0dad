WITH declared(table_name, pos, column_name, expected_type) AS (VALUES
  ('bus_delay_raw', 1, 'date', 'timestamp_ntz'), ('bus_delay_raw', 2, 'route', 'string'),
  ('bus_delay_raw', 3, 'time', 'string'), ('bus_delay_raw', 4, 'day', 'string'),
  ('bus_delay_raw', 5, 'location', 'string'), ('bus_delay_raw', 6, 'incident', 'string'),
  ('bus_delay_raw', 7, 'min_delay', 'bigint'), ('bus_delay_raw', 8, 'min_gap', 'bigint'),
  ('bus_delay_raw', 9, 'direction', 'string'), ('bus_delay_raw', 10, 'vehicle', 'bigint'),
  ('bus_delay_raw', 11, 'source_file', 'string'),
  ('streetcar_delay_raw', 1, 'date', 'timestamp_ntz'), ('streetcar_delay_raw', 2, 'line', 'string'),
  ('streetcar_delay_raw', 3, 'time', 'string'), ('streetcar_delay_raw', 4, 'day', 'string'),
  ('streetcar_delay_raw', 5, 'location', 'string'), ('streetcar_delay_raw', 6, 'incident', 'string'),
  ('streetcar_delay_raw', 7, 'min_delay', 'bigint'), ('streetcar_delay_raw', 8, 'min_gap', 'bigint'),
  ('streetcar_delay_raw', 9, 'bound', 'string'), ('streetcar_delay_raw', 10, 'vehicle', 'bigint'),
  ('streetcar_delay_raw', 11, 'source_file', 'string'),
  ('subway_delay_raw', 1, 'date', 'timestamp_ntz'), ('subway_delay_raw', 2, 'time', 'string'),
  ('subway_delay_raw', 3, 'day', 'string'), ('subway_delay_raw', 4, 'station', 'string'),
  ('subway_delay_raw', 5, 'code', 'string'), ('subway_delay_raw', 6, 'min_delay', 'bigint'),
  ('subway_delay_raw', 7, 'min_gap', 'bigint'), ('subway_delay_raw', 8, 'bound', 'string'),
  ('subway_delay_raw', 9, 'line', 'string'), ('subway_delay_raw', 10, 'vehicle', 'bigint'),
  ('subway_delay_raw', 11, 'source_file', 'string')),
found AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'DATE' THEN 'date'
                        ELSE lower(data_type) END AS found_type
  FROM duckdb_columns()
  WHERE table_name IN ('bus_delay_raw', 'streetcar_delay_raw', 'subway_delay_raw'))
SELECT coalesce(d.table_name, f.table_name) AS table_name, coalesce(d.column_name, f.column_name) AS column_name,
       d.expected_type, f.found_type,
       CASE WHEN f.found_type IS NULL THEN 'missing' WHEN d.expected_type IS NULL THEN 'extra'
            WHEN d.expected_type = f.found_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM declared d FULL OUTER JOIN found f ON d.table_name = f.table_name AND d.column_name = f.column_name
