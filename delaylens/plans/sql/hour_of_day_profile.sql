WITH t AS (SELECT *, trim("Time") AS tt FROM all_delays),
h AS (
  SELECT *,
    CASE
      WHEN regexp_matches(tt, '^(\d{1,2}):([0-5]\d)$')
           AND CAST(regexp_extract(tt, '^(\d{1,2}):', 1) AS INTEGER) <= 23
        THEN CAST(regexp_extract(tt, '^(\d{1,2}):', 1) AS INTEGER)
      WHEN regexp_matches(tt, '^(\d{1,2}):([0-5]\d):([0-5]\d) ([AaPp][Mm])$')
           AND CAST(regexp_extract(tt, '^(\d{1,2}):', 1) AS INTEGER) BETWEEN 1 AND 12
        THEN CAST(regexp_extract(tt, '^(\d{1,2}):', 1) AS INTEGER) % 12
             + CASE WHEN upper(right(tt, 2)) = 'PM' THEN 12 ELSE 0 END
    END AS hour
  FROM t)
SELECT service_type, hour, count(*) AS incidents, CAST(sum("Min Delay") AS BIGINT) AS total_delay,
       avg("Min Delay") AS mean_delay
FROM h GROUP BY ALL
