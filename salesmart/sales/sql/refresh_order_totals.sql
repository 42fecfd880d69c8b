WITH totals AS (
    SELECT salesorderid, count(*) AS lines,
           round(sum(unitprice::DECIMAL(38, 4) * (1 - unitpricediscount) * orderqty), 4) AS amount
    FROM (SELECT DISTINCT * FROM sales_order_detail) GROUP BY salesorderid
)
SELECT salesorderid, revisionnumber, 'SO' || salesorderid AS salesordernumber,
       'AW' || lpad(customerid::VARCHAR, greatest(8, length(customerid::VARCHAR))::INTEGER, '0') AS customer_account,
       coalesce(lines, 0) AS line_count, subtotal AS old_subtotal,
       coalesce(amount, subtotal)::DECIMAL(38, 4) AS new_subtotal, new_subtotal + taxamt + freight AS new_totaldue
FROM sales_order_header LEFT JOIN totals USING (salesorderid)
