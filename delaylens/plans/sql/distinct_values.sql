SELECT DISTINCT * FROM (
  SELECT 'bus' AS service_type, 'Incident' AS column_name, "Incident" AS value FROM bus_delays
  UNION ALL SELECT 'bus', 'Location', "Location" FROM bus_delays
  UNION ALL SELECT 'streetcar', 'Incident', "Incident" FROM streetcar_delays
  UNION ALL SELECT 'streetcar', 'Location', "Location" FROM streetcar_delays)
