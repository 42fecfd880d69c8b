SELECT businessentityid, title, firstname, middlename, lastname, suffix, entry_name AS shift, department, groupname,
       startdate, enddate
FROM ${spells}
JOIN business_entities USING (businessentityid)
JOIN code_lists ON list_name = 'Shift' AND entry_code = shiftcode
WHERE entitykind = 'person'
