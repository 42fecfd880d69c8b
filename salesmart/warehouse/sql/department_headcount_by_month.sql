SELECT departmentcode, month_end, department, count(DISTINCT businessentityid) AS headcount
FROM (
    SELECT *, last_day(unnest(generate_series(date_trunc('month', startdate), DATE '2014-06-30', INTERVAL 1 MONTH)))
                  AS month_end
    FROM ${spells}
)
WHERE enddate IS NULL OR enddate >= month_end
GROUP BY ALL
