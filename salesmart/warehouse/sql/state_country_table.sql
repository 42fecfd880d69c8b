SELECT state.entry_id AS stateprovinceid, rtrim(state.entry_code, ' ') AS stateprovincecode,
       state.isonlystateprovinceflag, state.entry_name AS stateprovincename, state.parent_id AS territoryid,
       state.countryregioncode, country.entry_name AS countryregionname
FROM code_lists state JOIN code_lists country ON country.entry_code = state.countryregioncode
WHERE state.list_name = 'StateProvince' AND country.list_name = 'CountryRegion'
