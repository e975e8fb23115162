SELECT area_id, date, if(measure = 'cpi', 'Verðbólga', 'Verðbólga án húsnæðis') AS name, row_change AS value
FROM {{yoy_change}}
WHERE measure IN ('cpi', 'cpi_ex_housing')
