WITH r AS (SELECT count(*) AS raw_rows,
                  count(*) FILTER (WHERE code IS NULL OR code NOT IN (SELECT "Delay_Code" FROM delay_code_lookup)) AS unmatched_rows
           FROM subway_delay_raw),
o AS (SELECT count(*) AS output_rows FROM subway_delays)
SELECT raw_rows, unmatched_rows, raw_rows - unmatched_rows AS matched_rows, output_rows,
       output_rows - (raw_rows - unmatched_rows) AS extra_rows
FROM r, o
