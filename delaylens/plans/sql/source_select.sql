WITH l AS (
  SELECT service, url, position, TRY_CAST(regexp_extract(url, '-data-(\d+)\.xlsx$', 1) AS INTEGER) AS year
  FROM source_links WHERE regexp_matches(url, '[^/]*-data-\d+\.xlsx$'))
SELECT service, year, arg_min(url, position) AS url FROM l WHERE year IN (2022, 2023) GROUP BY service, year
