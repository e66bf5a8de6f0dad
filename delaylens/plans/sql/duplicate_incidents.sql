WITH b AS (SELECT *, count(*) AS n FROM bus_delay_raw GROUP BY ALL),
s AS (SELECT *, count(*) AS n FROM streetcar_delay_raw GROUP BY ALL),
u AS (SELECT *, count(*) AS n FROM subway_delay_raw GROUP BY ALL),
g AS (SELECT 'bus_delay_raw' AS table_name, source_file, n FROM b
      UNION ALL SELECT 'streetcar_delay_raw', source_file, n FROM s
      UNION ALL SELECT 'subway_delay_raw', source_file, n FROM u)
SELECT table_name, source_file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM g GROUP BY ALL
