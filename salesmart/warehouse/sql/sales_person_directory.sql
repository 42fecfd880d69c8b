SELECT businessentityid, title, firstname, middlename, lastname, suffix, jobtitle, phonenumber, phonenumbertype,
       emailaddress, emailpromotion, addressline1, addressline2, city, stateprovincename, postalcode,
       countryregionname, entry_name AS territoryname, group_name AS territorygroup, salesquota, salesytd,
       saleslastyear
FROM employees
JOIN ${reachable_persons} USING (businessentityid)
JOIN ${located_addresses} USING (businessentityid)
LEFT JOIN code_lists ON list_name = 'SalesTerritory' AND entry_id = territoryid
WHERE salespersonflag
