SELECT *, count(*) AS orphan_rows
FROM (
    SELECT 'sales_order_detail', 'salesorderid', salesorderid
    FROM sales_order_detail ANTI JOIN sales_order_header USING (salesorderid)
    UNION ALL SELECT 'sales_order_detail', 'productid', productid
    FROM sales_order_detail ANTI JOIN products USING (productid)
    UNION ALL SELECT 'sales_order_header', 'customerid', customerid
    FROM sales_order_header ANTI JOIN business_entities USING (customerid)
    UNION ALL SELECT 'sales_order_header', 'salespersonid', salespersonid
    FROM sales_order_header ANTI JOIN employees ON businessentityid = salespersonid AND salespersonflag
    UNION ALL SELECT 'sales_order_header', 'territoryid', territoryid
    FROM sales_order_header ANTI JOIN code_lists ON entry_id = territoryid AND list_name = 'SalesTerritory'
    UNION ALL SELECT 'sales_order_header', 'billtoaddressid', billtoaddressid
    FROM sales_order_header ANTI JOIN addresses ON addressid = billtoaddressid
    UNION ALL SELECT 'sales_order_header', 'shiptoaddressid', shiptoaddressid
    FROM sales_order_header ANTI JOIN addresses ON addressid = shiptoaddressid
    UNION ALL SELECT 'products', 'productmodelid', productmodelid
    FROM products ANTI JOIN product_models USING (productmodelid)
    UNION ALL SELECT 'products', 'productsubcategoryid', productsubcategoryid
    FROM products ANTI JOIN code_lists ON entry_id = productsubcategoryid AND list_name = 'ProductSubcategory'
    UNION ALL SELECT 'addresses', 'businessentityid', businessentityid
    FROM addresses ANTI JOIN business_entities USING (businessentityid)
    UNION ALL SELECT 'addresses', 'stateprovinceid', stateprovinceid
    FROM addresses ANTI JOIN code_lists ON entry_id = stateprovinceid AND list_name = 'StateProvince'
    UNION ALL SELECT 'business_entities', 'contactofid', contactofid
    FROM business_entities child ANTI JOIN business_entities parent ON parent.businessentityid = child.contactofid
) orphans(table_name, column_name, missing_id)
WHERE missing_id IS NOT NULL GROUP BY ALL
