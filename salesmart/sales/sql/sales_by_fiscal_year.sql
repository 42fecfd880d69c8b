SELECT * EXCLUDE (subtotal), sum(subtotal) AS salestotal FROM ${seller_orders} GROUP BY ALL
