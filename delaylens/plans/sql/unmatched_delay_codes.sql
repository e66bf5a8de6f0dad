WITH lost AS (
  SELECT code, count(*) AS rows FROM subway_delay_raw
  WHERE code IS NULL OR code NOT IN (SELECT "Delay_Code" FROM delay_code_lookup) GROUP BY code),
tidy AS (SELECT DISTINCT upper(regexp_replace("Delay_Code", '^\s+|\s+$', '', 'g')) AS k FROM delay_code_lookup)
SELECT code AS "Code", rows,
       CASE WHEN code IS NULL THEN NULL
            ELSE upper(regexp_replace(code, '^\s+|\s+$', '', 'g')) IN (SELECT k FROM tidy) END AS near_match
FROM lost
