SELECT line.*, coalesce(sub.entry_name, 'Unknown Category') AS subcategory,
       coalesce(top.entry_name, 'Unknown Category') AS top_category,
       line.orderqty * line.unitprice::DECIMAL(38, 4) AS amount
FROM sales_order_detail line
LEFT JOIN products USING (productid)
LEFT JOIN code_lists sub ON sub.list_name = 'ProductSubcategory' AND sub.entry_id = productsubcategoryid
LEFT JOIN code_lists top ON top.list_name = 'ProductCategory' AND top.entry_id = sub.parent_id
