SELECT 'bus_delay_raw' AS table_name, source_file, count(*) AS rows,
       count(*) FILTER (WHERE "date" IS NULL) AS null_date,
       count(*) FILTER (WHERE "date" IS NOT NULL AND "day" IS NOT NULL AND dayname("date") <> "day") AS day_mismatch,
       count(*) FILTER (WHERE vehicle = 0) AS zero_vehicle,
       count(*) FILTER (WHERE vehicle IS NULL) AS null_vehicle,
       count(*) FILTER (WHERE route IS NULL OR NOT regexp_matches(route, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) AS non_numeric_route,
       count(*) FILTER (WHERE min_delay < 0) AS negative_delay,
       count(*) FILTER (WHERE min_gap < min_delay) AS gap_below_delay,
       count(*) FILTER (WHERE "date" IS NOT NULL AND year("date") <> CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER)) AS late_rows
FROM bus_delay_raw GROUP BY source_file
UNION ALL
SELECT 'streetcar_delay_raw' AS table_name, source_file, count(*) AS rows,
       count(*) FILTER (WHERE "date" IS NULL) AS null_date,
       count(*) FILTER (WHERE "date" IS NOT NULL AND "day" IS NOT NULL AND dayname("date") <> "day") AS day_mismatch,
       count(*) FILTER (WHERE vehicle = 0) AS zero_vehicle,
       count(*) FILTER (WHERE vehicle IS NULL) AS null_vehicle,
       count(*) FILTER (WHERE line IS NULL OR NOT regexp_matches(line, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')) AS non_numeric_route,
       count(*) FILTER (WHERE min_delay < 0) AS negative_delay,
       count(*) FILTER (WHERE min_gap < min_delay) AS gap_below_delay,
       count(*) FILTER (WHERE "date" IS NOT NULL AND year("date") <> CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER)) AS late_rows
FROM streetcar_delay_raw GROUP BY source_file
UNION ALL
SELECT 'subway_delay_raw' AS table_name, source_file, count(*) AS rows,
       count(*) FILTER (WHERE "date" IS NULL) AS null_date,
       count(*) FILTER (WHERE "date" IS NOT NULL AND "day" IS NOT NULL AND dayname("date") <> "day") AS day_mismatch,
       count(*) FILTER (WHERE vehicle = 0) AS zero_vehicle,
       count(*) FILTER (WHERE vehicle IS NULL) AS null_vehicle,
       CAST(NULL AS BIGINT) AS non_numeric_route,
       count(*) FILTER (WHERE min_delay < 0) AS negative_delay,
       count(*) FILTER (WHERE min_gap < min_delay) AS gap_below_delay,
       count(*) FILTER (WHERE "date" IS NOT NULL AND year("date") <> CAST(regexp_extract(source_file, '-data-(\d+)\.xlsx', 1) AS INTEGER)) AS late_rows
FROM subway_delay_raw GROUP BY source_file
