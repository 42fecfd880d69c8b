SELECT 'sales_order_header' AS table_name, salesorderid, NULL::BIGINT AS salesorderdetailid, count(*) AS key_rows,
       count(DISTINCT header) AS distinct_rows
FROM sales_order_header header GROUP BY salesorderid HAVING count(*) > 1
UNION ALL
SELECT 'sales_order_detail', salesorderid, salesorderdetailid, count(*), count(DISTINCT line)
FROM sales_order_detail line GROUP BY salesorderid, salesorderdetailid HAVING count(*) > 1
