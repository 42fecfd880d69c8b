SELECT persons.*, phone.phonenumber, entry_name AS phonenumbertype,
       unnest(if(len(emails) > 0, emails, [NULL])) AS emailaddress
FROM (
    SELECT *, unnest(if(len(phones) > 0, phones, [NULL])) AS phone FROM business_entities WHERE entitykind = 'person'
) persons
LEFT JOIN code_lists ON list_name = 'PhoneNumberType' AND entry_code = phone.typecode
