WITH d AS (SELECT "Bus_Number", "Date", count(*) AS day_incidents FROM bus_delays
           WHERE "Bus_Number" IS NOT NULL AND "Bus_Number" <> 0 AND "Date" IS NOT NULL GROUP BY ALL)
SELECT a."Bus_Number", a."Date", a.day_incidents,
       (SELECT CAST(sum(b.day_incidents) AS BIGINT) FROM d b
        WHERE b."Bus_Number" = a."Bus_Number" AND b."Date" BETWEEN a."Date" - 6 AND a."Date") AS incidents_7d
FROM d a
