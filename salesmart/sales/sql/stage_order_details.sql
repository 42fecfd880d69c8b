SELECT *, count(*) OVER (PARTITION BY salesorderid, salesorderdetailid) AS key_rows FROM sales_order_detail
