SELECT salespersonid, fullname, jobtitle, salesterritory, sum(subtotal) FILTER (fiscalyear = 2012) AS fy2012,
       sum(subtotal) FILTER (fiscalyear = 2013) AS fy2013, sum(subtotal) FILTER (fiscalyear = 2014) AS fy2014
FROM ${seller_orders} GROUP BY ALL
