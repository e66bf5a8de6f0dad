SELECT "Location", count(*) AS est_incidents FROM road_delays
WHERE "Location" IS NOT NULL GROUP BY "Location"
HAVING count(*) >= 0.01 * (SELECT count(*) FROM road_delays)
