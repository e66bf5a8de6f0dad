-- The published delay tables over the raw sheets, for DuckDB.
-- Each report's SQL is run with these definitions in scope.
bus_delays AS (
  SELECT CAST("date" AS DATE) AS "Date",
         TRY_CAST(trunc(TRY_CAST(route AS DOUBLE)) AS INTEGER) AS "Bus_Route",
         "time" AS "Time", "day" AS "Day",
         array_to_string(list_transform(string_split(lower(location), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS "Location",
         incident AS "Incident",
         TRY_CAST(min_delay AS INTEGER) AS "Min Delay",
         TRY_CAST(min_gap AS INTEGER) AS "Min Gap",
         direction AS "Direction",
         TRY_CAST(vehicle AS INTEGER) AS "Bus_Number"
  FROM bus_delay_raw
  WHERE regexp_matches(route, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
),
streetcar_delays AS (
  SELECT CAST("date" AS DATE) AS "Date",
         TRY_CAST(trunc(TRY_CAST(line AS DOUBLE)) AS INTEGER) AS "Strcar_Route",
         "time" AS "Time", "day" AS "Day",
         array_to_string(list_transform(string_split(lower(location), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS "Location",
         incident AS "Incident",
         TRY_CAST(min_delay AS INTEGER) AS "Min Delay",
         TRY_CAST(min_gap AS INTEGER) AS "Min Gap",
         bound AS "Direction",
         TRY_CAST(vehicle AS INTEGER) AS "Strcar_Number"
  FROM streetcar_delay_raw
  WHERE regexp_matches(line, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
),
subway_delays_undecoded AS (
  SELECT CAST("date" AS DATE) AS "Date", "time" AS "Time", "day" AS "Day",
         array_to_string(list_transform(string_split(lower(station), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS "Station",
         code AS "Code",
         TRY_CAST(min_delay AS INTEGER) AS "Min Delay",
         TRY_CAST(min_gap AS INTEGER) AS "Min Gap",
         bound AS "Direction",
         CASE line WHEN 'YU' THEN 'Yonge-University (YU)' WHEN 'BD' THEN 'Bloor-Danforth (BD)'
                   WHEN 'SRT' THEN 'Scarborough (SRT)' WHEN 'SHP' THEN 'Sheppard (SHP)' ELSE line END AS "Line",
         TRY_CAST(vehicle AS INTEGER) AS "Train_Num"
  FROM subway_delay_raw
),
delay_code_lookup AS (
  SELECT unnamed_2 AS "Delay_Code", unnamed_3 AS "Code_Description"
  FROM delay_code_sheet WHERE unnamed_2 <> 'SUB RMENU CODE'
  UNION ALL
  SELECT unnamed_6, unnamed_7
  FROM delay_code_sheet WHERE unnamed_2 <> 'SUB RMENU CODE' AND unnamed_6 IS NOT NULL
),
subway_delays AS (
  SELECT s."Date", s."Time", s."Day", s."Station", s."Min Delay", s."Min Gap", s."Direction",
         s."Line", s."Train_Num", l."Delay_Code", l."Code_Description"
  FROM subway_delays_undecoded s JOIN delay_code_lookup l ON s."Code" = l."Delay_Code"
),
road_delays AS (
  SELECT "Date", "Time", "Day", "Location" || ', Toronto' AS "Location", "Incident", "Min Delay",
         "Min Gap", "Direction", 'bus' AS service_type FROM bus_delays
  UNION ALL
  SELECT "Date", "Time", "Day", "Location" || ', Toronto', "Incident", "Min Delay",
         "Min Gap", "Direction", 'streetcar' FROM streetcar_delays
),
all_delays AS (
  SELECT "Date", "Time", "Day", "Min Delay", "Min Gap", "Direction", 'bus' AS service_type FROM bus_delays
  UNION ALL
  SELECT "Date", "Time", "Day", "Min Delay", "Min Gap", "Direction", 'streetcar' FROM streetcar_delays
  UNION ALL
  SELECT "Date", "Time", "Day", "Min Delay", "Min Gap", "Direction", 'subway' FROM subway_delays
)
