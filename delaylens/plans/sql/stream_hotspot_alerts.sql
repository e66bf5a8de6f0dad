SELECT "Location", "Date", count(*) AS incidents
FROM road_delays WHERE "Location" IS NOT NULL AND "Date" IS NOT NULL
GROUP BY ALL HAVING count(*) >= 10
