WITH transactions AS MATERIALIZED (
    SELECT * FROM ${valid_lines} WHERE folder IN ('TransactionHistory', 'TransactionHistoryArchive')
    QUALIFY row_number() OVER (
        PARTITION BY f[1]::BIGINT ORDER BY folder, f[9]::TIMESTAMP DESC, file_name DESC, line_no DESC) = 1
), months AS (
    SELECT f[2]::BIGINT AS productid, date_trunc('month', f[5]::TIMESTAMP)::DATE AS month_start,
           sum(if(f[6] ILIKE 'W', f[7]::BIGINT, 0))::BIGINT AS made_qty,
           sum(if(f[6] ILIKE 'P', f[7]::BIGINT, 0))::BIGINT AS purchased_qty,
           sum(if(f[6] ILIKE 'S', f[7]::BIGINT, 0))::BIGINT AS sold_qty
    FROM transactions GROUP BY ALL
)
SELECT *, sum(made_qty + purchased_qty - sold_qty) OVER (PARTITION BY productid ORDER BY month_start)::BIGINT
              AS running_balance
FROM months
