SELECT * FROM bus_delays
ORDER BY "Date" NULLS FIRST, "Bus_Route" NULLS FIRST, "Time" COLLATE C NULLS FIRST, "Day" COLLATE C NULLS FIRST,
         "Location" COLLATE C NULLS FIRST, "Incident" COLLATE C NULLS FIRST, "Min Delay" NULLS FIRST,
         "Min Gap" NULLS FIRST, "Direction" COLLATE C NULLS FIRST, "Bus_Number" NULLS FIRST
LIMIT 5
