WITH latest AS (
    SELECT * FROM sales_order_header
    QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY revisionnumber DESC, modifieddate DESC,
                               subtotal DESC, totaldue DESC NULLS LAST, currencyrateid DESC NULLS LAST) = 1
), priced AS (
    SELECT salesorderid, latest.currencyrateid,
           CASE WHEN latest.currencyrateid IS NULL THEN 'base' WHEN rates.averagerate > 0 THEN 'converted'
                ELSE 'no_rate' END AS rate_status,
           if(rate_status = 'base', 'QQA', tocurrencycode) AS currencycode,
           if(rate_status = 'base', 1, rates.averagerate)::DECIMAL(19, 4) AS averagerate, subtotal, totaldue
    FROM latest LEFT JOIN currency_rates rates
      ON rates.currencyrateid = latest.currencyrateid AND fromcurrencycode = 'QQA' AND rates.averagerate > 0
)
SELECT * EXCLUDE (rate),
       (sign(subtotal) * (((abs(subtotal)::DECIMAL(38, 4) * 200000000)::HUGEINT + rate) // (2 * rate)))::DECIMAL(38, 0)
           * 0.0001 AS subtotal_base,
       (sign(totaldue) * (((abs(totaldue)::DECIMAL(38, 4) * 200000000)::HUGEINT + rate) // (2 * rate)))::DECIMAL(38, 0)
           * 0.0001 AS totaldue_base
FROM (SELECT *, (averagerate::DECIMAL(38, 4) * 10000)::HUGEINT AS rate FROM priced)
