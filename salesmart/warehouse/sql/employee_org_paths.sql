SELECT businessentityid, path AS organizationnode, (len(string_split(path, '/')) - 2)::INTEGER AS organizationlevel,
       CASE WHEN path <> '/' THEN regexp_replace(path, '[^/]+/?$', '') END AS parentnode
FROM ${employee_paths}
