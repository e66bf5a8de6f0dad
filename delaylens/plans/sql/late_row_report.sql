SELECT 'bus_delay_raw' AS table_name, CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER) AS file_year,
       CAST(date_trunc('month', "date") AS DATE) AS month, count(*) AS rows
FROM bus_delay_raw
WHERE "date" IS NOT NULL AND year("date") <> CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER)
GROUP BY ALL
UNION ALL
SELECT 'streetcar_delay_raw' AS table_name, CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER) AS file_year,
       CAST(date_trunc('month', "date") AS DATE) AS month, count(*) AS rows
FROM streetcar_delay_raw
WHERE "date" IS NOT NULL AND year("date") <> CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER)
GROUP BY ALL
UNION ALL
SELECT 'subway_delay_raw' AS table_name, CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER) AS file_year,
       CAST(date_trunc('month', "date") AS DATE) AS month, count(*) AS rows
FROM subway_delay_raw
WHERE "date" IS NOT NULL AND year("date") <> CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER)
GROUP BY ALL
