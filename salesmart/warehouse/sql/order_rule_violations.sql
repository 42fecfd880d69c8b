SELECT * EXCLUDE (holds)
FROM (
    SELECT 'sales_order_header' AS table_name,
           unnest(['status', 'duedate', 'shipdate', 'subtotal', 'taxamt', 'freight']) AS rule_name,
           unnest([status BETWEEN 0 AND 8, duedate >= orderdate, shipdate >= orderdate, subtotal >= 0, taxamt >= 0,
                   freight >= 0]) AS holds,
           salesorderid, NULL::BIGINT AS salesorderdetailid, rowguid
    FROM sales_order_header
    UNION ALL
    SELECT 'sales_order_detail', unnest(['orderqty', 'unitprice', 'unitpricediscount']),
           unnest([orderqty > 0, unitprice >= 0, unitpricediscount >= 0]), salesorderid, salesorderdetailid, rowguid
    FROM sales_order_detail
)
WHERE NOT holds
