WITH l AS (
  SELECT service, url, position,
         TRY_CAST(regexp_extract(url, '-data-(\d+)\.xlsx$', 1) AS INTEGER) AS year,
         regexp_extract(url, 'resource/(.*?)/download/', 1) AS resource_id
  FROM source_links WHERE regexp_matches(url, '[^/]*-data-\d+\.xlsx$'))
SELECT service, year, arg_max(resource_id, position) AS resource_id, arg_max(url, position) AS url
FROM l GROUP BY service, year
