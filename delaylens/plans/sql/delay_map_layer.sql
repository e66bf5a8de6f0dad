WITH listed AS (
  SELECT upper(trim(regexp_replace(place, '[\s\x{00A0}]+', ' ', 'g'))) AS form, min(place_id) AS place_id
  FROM place_points
  WHERE place IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY 1
),
stored AS (
  SELECT route, location, min_delay FROM bus_delay_raw
  UNION ALL
  SELECT line, location, min_delay FROM streetcar_delay_raw
)
SELECT p.place_id, p.place, p.latitude, p.longitude, count(*) AS incidents,
       CAST(sum(s.min_delay) AS BIGINT) AS total_delay
FROM stored s
LEFT JOIN listed l ON l.form = upper(trim(regexp_replace(s.location, '[\s\x{00A0}]+', ' ', 'g')))
LEFT JOIN place_points p ON p.place_id = l.place_id
WHERE regexp_matches(s.route, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
GROUP BY ALL
