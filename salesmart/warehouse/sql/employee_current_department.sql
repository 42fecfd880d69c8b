SELECT businessentityid, title, firstname, middlename, lastname, suffix, jobtitle, department, groupname, startdate
FROM ${spells} JOIN business_entities USING (businessentityid) WHERE entitykind = 'person' AND enddate IS NULL
