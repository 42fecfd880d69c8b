SELECT entitykind, businessentityid, addressid, addresstypeid, businessname, addresstype, addressline1, addressline2,
       city, stateprovincename, postalcode, countryregionname
FROM business_entities JOIN ${located_addresses} USING (businessentityid) WHERE addresstype IS NOT NULL
