WITH v AS (
  SELECT 'Incident' AS column_name, "Incident" AS value, 1 AS a, 0 AS b FROM bus_delays
  UNION ALL SELECT 'Location', "Location", 1, 0 FROM bus_delays
  UNION ALL SELECT 'Incident', "Incident", 0, 1 FROM streetcar_delays
  UNION ALL SELECT 'Location', "Location", 0, 1 FROM streetcar_delays),
f AS (SELECT column_name, value, sum(a) AS n_a, sum(b) AS n_b FROM v GROUP BY column_name, value)
SELECT column_name, count(*) FILTER (WHERE n_a > 0 AND n_b > 0) AS common_count FROM f GROUP BY column_name
