SELECT table_name, rule_name, count(rowguid) AS rows_checked, count(rowguid) FILTER (NOT holds) AS violations
FROM (
    SELECT 'products' AS table_name, rowguid,
           unnest(['productname', 'safetystocklevel', 'reorderpoint', 'weight', 'standardcost', 'listprice',
                   'productline', 'sellenddate']) AS rule_name,
           unnest([length(productname) <= 50, safetystocklevel > 0, reorderpoint > 0, weight > 0, standardcost >= 0,
                   listprice >= 0, regexp_full_match(productline, '[STMRstmr] *'), sellenddate >= sellstartdate])
               AS holds
    FROM (SELECT 1) LEFT JOIN products ON true
    UNION ALL
    SELECT 'business_entities', rowguid,
           unnest(['name_present', 'name_length', 'phone_length', 'persontype', 'emailpromotion', 'creditrating']),
           unnest([if(entitykind = 'person', firstname || lastname, businessname) IS NOT NULL,
                   list_max([length(part) FOR part IN [firstname, middlename, lastname, businessname]]) <= 50,
                   list_max([length(phone.phonenumber) FOR phone IN phones]) <= 25,
                   regexp_full_match(persontype, '(?i)(SC|VC|IN|EM|SP|GC) *'), emailpromotion BETWEEN 0 AND 2,
                   creditrating BETWEEN 1 AND 5])
    FROM (SELECT 1) LEFT JOIN business_entities ON true
)
GROUP BY ALL
