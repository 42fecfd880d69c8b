SELECT productid, productname, modelname AS productmodel, rtrim(item.cultureid, ' ') AS cultureid, item.description,
       count(*) OVER (PARTITION BY productid, rtrim(item.cultureid, ' ')) AS key_rows
FROM products
JOIN (SELECT productmodelid, modelname, unnest(descriptions) AS item FROM product_models) USING (productmodelid)
WHERE item IS NOT NULL
