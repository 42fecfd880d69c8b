SELECT businessentityid, ratechangedate, rate, payfrequency
FROM employees LEFT JOIN (
    SELECT * FROM employee_pay_history
    WHERE ratechangedate::DATE <= DATE '2014-07-01' AND rate BETWEEN 6.5 AND 200 AND payfrequency IN (1, 2)
    QUALIFY row_number() OVER (
        PARTITION BY businessentityid ORDER BY ratechangedate DESC, modifieddate DESC, rate DESC, payfrequency DESC) = 1
) USING (businessentityid)
