SELECT unnamed_2 AS "Delay_Code", unnamed_3 AS "Code_Description"
FROM delay_code_sheet WHERE unnamed_2 IS DISTINCT FROM 'SUB RMENU CODE' AND unnamed_2 IS NOT NULL
UNION ALL
SELECT unnamed_6, unnamed_7
FROM delay_code_sheet WHERE unnamed_2 IS DISTINCT FROM 'SUB RMENU CODE' AND unnamed_6 IS NOT NULL
