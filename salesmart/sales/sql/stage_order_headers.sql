SELECT *, count(*) OVER (PARTITION BY salesorderid) AS key_rows FROM sales_order_header
