SELECT addresses.* EXCLUDE (modifieddate), state.entry_name AS stateprovincename,
       country.entry_name AS countryregionname, kind.entry_name AS addresstype
FROM addresses
JOIN code_lists state ON state.list_name = 'StateProvince' AND state.entry_id = stateprovinceid
JOIN code_lists country ON country.list_name = 'CountryRegion' AND country.entry_code = state.countryregioncode
LEFT JOIN code_lists kind ON kind.list_name = 'AddressType' AND kind.entry_id = addresstypeid
