SELECT businessentityid, title, firstname, middlename, lastname, suffix, jobtitle, phonenumber, phonenumbertype,
       emailaddress, emailpromotion, addressline1, addressline2, city, stateprovincename, postalcode,
       countryregionname, additionalcontactinfo
FROM employees JOIN ${reachable_persons} USING (businessentityid) JOIN ${located_addresses} USING (businessentityid)
