SELECT businessentityid, title, firstname, middlename, lastname, suffix, phonenumber, phonenumbertype, emailaddress,
       emailpromotion, addresstype, addressline1, addressline2, city, stateprovincename, postalcode,
       countryregionname, demographics
FROM ${reachable_persons} JOIN ${located_addresses} USING (businessentityid)
WHERE customerid IS NOT NULL AND storeid IS NULL AND addresstype IS NOT NULL
