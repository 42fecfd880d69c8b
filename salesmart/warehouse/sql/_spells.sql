SELECT spells.*, entry_name AS department, group_name AS groupname
FROM (SELECT businessentityid, jobtitle, unnest(departmenthistory, recursive := true) FROM employees) spells
JOIN code_lists ON list_name = 'Department' AND entry_code = departmentcode
