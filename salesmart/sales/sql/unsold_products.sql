SELECT productid, productname, listprice, coalesce(entry_name, 'Unknown Category') AS category
FROM products
ANTI JOIN sales_order_detail USING (productid)
LEFT JOIN code_lists ON list_name = 'ProductSubcategory' AND entry_id = productsubcategoryid
WHERE finishedgoodsflag
