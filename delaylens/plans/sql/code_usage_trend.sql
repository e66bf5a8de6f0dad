WITH per AS (
  SELECT CAST(date_trunc('month', "Date") AS DATE) AS month, "Code", count(*) AS incidents,
         CAST(sum("Min Delay") AS BIGINT) AS total_delay
  FROM subway_delays_undecoded GROUP BY ALL)
SELECT month, "Code", "Code" IN (SELECT "Delay_Code" FROM delay_code_lookup) IS TRUE AS decoded,
       incidents, total_delay
FROM per
