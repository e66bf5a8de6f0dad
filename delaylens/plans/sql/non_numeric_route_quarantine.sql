SELECT 'bus' AS service_type, source_file, route AS route_value, "date" AS "Date",
       location AS "Location", incident AS "Incident"
FROM bus_delay_raw
WHERE route IS NULL OR NOT regexp_matches(route, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
UNION ALL
SELECT 'streetcar' AS service_type, source_file, line AS route_value, "date" AS "Date",
       location AS "Location", incident AS "Incident"
FROM streetcar_delay_raw
WHERE line IS NULL OR NOT regexp_matches(line, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
