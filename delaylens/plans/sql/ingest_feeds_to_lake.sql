SELECT 'bus' AS service, TRY_CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER) AS year,
       count(*) AS rows
FROM bus_delay_raw WHERE regexp_matches(route, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') GROUP BY ALL
UNION ALL
SELECT 'streetcar', TRY_CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER), count(*)
FROM streetcar_delay_raw WHERE regexp_matches(line, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') GROUP BY ALL
UNION ALL
SELECT 'subway', TRY_CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER), count(*)
FROM subway_delay_raw GROUP BY ALL
