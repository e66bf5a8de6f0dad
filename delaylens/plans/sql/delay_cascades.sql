WITH t AS (SELECT *, trim("Time") AS tt FROM bus_delays),
m AS (
  SELECT *,
    CASE
      WHEN regexp_matches(tt, '^(\d{1,2}):([0-5]\d)$')
           AND CAST(regexp_extract(tt, '^(\d{1,2}):', 1) AS INTEGER) <= 23
        THEN CAST(regexp_extract(tt, '^(\d{1,2}):', 1) AS INTEGER) * 60
             + CAST(regexp_extract(tt, '^\d{1,2}:(\d\d)', 1) AS INTEGER)
      WHEN regexp_matches(tt, '^(\d{1,2}):([0-5]\d):([0-5]\d) ([AaPp][Mm])$')
           AND CAST(regexp_extract(tt, '^(\d{1,2}):', 1) AS INTEGER) BETWEEN 1 AND 12
        THEN (CAST(regexp_extract(tt, '^(\d{1,2}):', 1) AS INTEGER) % 12
              + CASE WHEN upper(right(tt, 2)) = 'PM' THEN 12 ELSE 0 END) * 60
             + CAST(regexp_extract(tt, '^\d{1,2}:(\d\d)', 1) AS INTEGER)
    END AS minute
  FROM t),
k AS (SELECT "Bus_Route", "Date", minute, "Min Delay" FROM m
      WHERE "Bus_Route" IS NOT NULL AND "Date" IS NOT NULL AND minute IS NOT NULL),
s AS (SELECT *, CASE WHEN minute - lag(minute) OVER w <= 30 THEN 0 ELSE 1 END AS is_start
      FROM k WINDOW w AS (PARTITION BY "Bus_Route", "Date" ORDER BY minute)),
c AS (SELECT *, sum(is_start) OVER (PARTITION BY "Bus_Route", "Date" ORDER BY minute, is_start DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cascade FROM s)
SELECT "Bus_Route", "Date", CAST(min(minute) AS INTEGER) AS start_minute,
       CAST(max(minute) AS INTEGER) AS end_minute, count(*) AS incidents,
       CAST(sum("Min Delay") AS BIGINT) AS total_delay
FROM c GROUP BY "Bus_Route", "Date", cascade
