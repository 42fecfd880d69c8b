SELECT business.entitykind, business.businessentityid, business.businessname, entry_name AS contacttype,
       person.title, person.firstname, person.middlename, person.lastname, person.suffix, phonenumber,
       phonenumbertype, emailaddress, person.emailpromotion
FROM business_entities business
JOIN ${reachable_persons} person ON person.contactofid = business.businessentityid
JOIN code_lists ON list_name = 'ContactType' AND entry_id = person.contacttypeid
