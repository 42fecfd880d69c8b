SELECT *, failures = 0 AS passed
FROM (
    SELECT 'salesorderheader', 'salesorderid', 'unique', count(*)
    FROM (SELECT 1 FROM sales_order_header GROUP BY salesorderid HAVING count(salesorderid) > 1)
    UNION ALL
    SELECT 'salesorderheader', unnest(['salesorderid', 'orderdate']), 'not_null',
           count(*) - unnest([count(salesorderid), count(orderdate)])
    FROM sales_order_header
    UNION ALL
    SELECT 'salesorderdetail', unnest(['salesorderid', 'salesorderdetailid', 'productid']), 'not_null',
           count(*) - unnest([count(salesorderid), count(salesorderdetailid), count(productid)])
    FROM sales_order_detail
) tests(model, column_name, test, failures)
