SELECT * FROM delay_code_sheet
