SELECT "Delay_Code", count(*) AS entries,
       count(DISTINCT "Code_Description") + max(CASE WHEN "Code_Description" IS NULL THEN 1 ELSE 0 END) AS descriptions
FROM delay_code_lookup GROUP BY "Delay_Code" HAVING count(*) > 1
