SELECT "Location", count(*) AS incidents, min("Date") AS first_date, max("Date") AS last_date,
       count(DISTINCT "Date") AS active_days
FROM road_delays WHERE "Location" IS NOT NULL GROUP BY "Location"
