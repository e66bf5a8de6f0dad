WITH chosen AS (
  SELECT DISTINCT service, TRY_CAST(regexp_extract(url, '-data-(\d+)\.xlsx$', 1) AS INTEGER) AS year
  FROM source_links WHERE regexp_matches(url, '[^/]*-data-\d+\.xlsx$')),
picked AS (SELECT * FROM chosen WHERE year IN (2022, 2023)),
bus_ok AS (
  SELECT count(*) AS n FROM bus_delay_raw r
  WHERE regexp_matches(route, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
    AND TRY_CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER) IN (SELECT year FROM picked WHERE service = 'bus')),
street_ok AS (
  SELECT count(*) AS n FROM streetcar_delay_raw r
  WHERE regexp_matches(line, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
    AND TRY_CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER) IN (SELECT year FROM picked WHERE service = 'streetcar')),
sub_ok AS (
  SELECT count(*) AS n FROM subway_delay_raw r JOIN delay_code_lookup l ON r.code = l."Delay_Code"
  WHERE TRY_CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER) IN (SELECT year FROM picked WHERE service = 'subway'))
SELECT 'bus_delays_table' AS table_name, (SELECT n FROM bus_ok) AS row_count
UNION ALL SELECT 'subway_delays_table', (SELECT n FROM sub_ok)
UNION ALL SELECT 'streetcar_delays_table', (SELECT n FROM street_ok)
UNION ALL SELECT 'road_delays_table', (SELECT n FROM bus_ok) + (SELECT n FROM street_ok)
UNION ALL SELECT 'all_delays_table', (SELECT n FROM bus_ok) + (SELECT n FROM street_ok) + (SELECT n FROM sub_ok)
