SELECT salespersonid, firstname || ' ' || coalesce(middlename || ' ', '') || lastname AS fullname, jobtitle,
       entry_name AS salesterritory, year(orderdate + INTERVAL 6 MONTH)::INTEGER AS fiscalyear, subtotal
FROM sales_order_header
JOIN employees seller ON seller.businessentityid = salespersonid AND salespersonflag
JOIN business_entities person ON person.businessentityid = salespersonid AND entitykind = 'person'
JOIN code_lists ON list_name = 'SalesTerritory' AND entry_id = seller.territoryid
