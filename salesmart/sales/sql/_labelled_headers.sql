SELECT sales_order_header.*, entry_name AS territory_name
FROM sales_order_header LEFT JOIN code_lists ON list_name = 'SalesTerritory' AND entry_id = territoryid
