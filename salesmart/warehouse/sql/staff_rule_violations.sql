SELECT businessentityid, rule_name, list_count([1 FOR holds IN outcomes IF NOT holds])::INTEGER AS violations
FROM (
    SELECT businessentityid,
           [birthdate BETWEEN DATE '1930-01-01' AND DATE '1996-07-01'] AS birthdate,
           [hiredate BETWEEN DATE '1996-07-01' AND DATE '2014-07-02'] AS hiredate,
           [regexp_full_match(maritalstatus, '[MSms] *')] AS maritalstatus,
           [regexp_full_match(gender, '[MFmf] *')] AS gender,
           [vacationhours BETWEEN -40 AND 240] AS vacationhours, [sickleavehours BETWEEN 0 AND 120] AS sickleavehours,
           [salesquota > 0] AS salesquota, [bonus >= 0] AS bonus, [commissionpct >= 0] AS commissionpct,
           [salesytd >= 0] AS salesytd, [saleslastyear >= 0] AS saleslastyear,
           [spell.enddate >= spell.startdate FOR spell IN departmenthistory] AS departmenthistory,
           [quota.salesquota > 0 FOR quota IN quotahistory] AS quotahistory
    FROM employees
) UNPIVOT (outcomes FOR rule_name IN (COLUMNS(* EXCLUDE (businessentityid))))
WHERE violations > 0
