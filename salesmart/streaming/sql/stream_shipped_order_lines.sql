SELECT DISTINCT salesorderid, salesorderdetailid, productid, orderqty * unitprice::DECIMAL(38, 4) AS line_revenue,
       revisionnumber, territoryid, shipdate
FROM sales_order_detail line JOIN sales_order_header header USING (salesorderid)
WHERE status = 5 AND header.modifieddate BETWEEN line.modifieddate AND line.modifieddate + INTERVAL 30 DAY
