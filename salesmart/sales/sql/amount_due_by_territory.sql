SELECT territory_name, year(modifieddate)::INTEGER AS year, month(modifieddate)::INTEGER AS month,
       sum(totaldue) AS total_due
FROM ${labelled_headers} GROUP BY ALL
