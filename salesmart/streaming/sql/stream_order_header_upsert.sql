SELECT DISTINCT ON (salesorderid)
       salesorderid, revisionnumber, modifieddate, status, totaldue, shipdate, territoryid, customerid
FROM sales_order_header ORDER BY ALL DESC NULLS LAST
