WITH RECURSIVE placed AS MATERIALIZED (SELECT * FROM ${employee_paths} WHERE path IS NOT NULL),
managers AS MATERIALIZED (
    SELECT own.businessentityid,
           first(above.businessentityid ORDER BY length(above.path) DESC, above.businessentityid) AS manager_id
    FROM placed own
    LEFT JOIN placed above ON above.path LIKE '%/' AND own.path <> above.path AND starts_with(own.path, above.path)
    GROUP BY own.businessentityid
), chains AS (
    SELECT * FROM managers WHERE manager_id IS NOT NULL
    UNION ALL
    SELECT chains.businessentityid, managers.manager_id
    FROM chains JOIN managers ON managers.businessentityid = chains.manager_id AND managers.manager_id IS NOT NULL
)
SELECT *, (SELECT count(*) FROM chains WHERE chains.businessentityid = own.businessentityid)::INTEGER AS chain_length,
       (SELECT count(*) FROM managers WHERE managers.manager_id = own.businessentityid) AS direct_reports,
       (SELECT count(*) FROM chains WHERE chains.manager_id = own.businessentityid) AS total_reports
FROM managers own
