-- Judges the rows of a relation named records; f is the list of a record's fields.
WITH split AS (SELECT *, [nullif(cell, '') FOR cell IN string_split(line_text, chr(9))] AS f FROM records),
cells AS (
    SELECT split.*, kind, width, f[place] AS cell,
           CASE rtrim(kind, '?')
               WHEN 'id' THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
               WHEN 'int' THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS INTEGER) IS NOT NULL
               WHEN 'small' THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS SMALLINT) IS NOT NULL
               WHEN 'money' THEN regexp_full_match(cell, '-?(0*\d{1,15}(\.\d{0,4}0*)?|\.\d{1,4}0*)')
               WHEN 'qty' THEN regexp_full_match(cell, '-?(0*\d{1,6}(\.\d{0,2}0*)?|\.\d{1,2}0*)')
               WHEN 'ts' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?')
                              AND try_strptime(cell[:19], '%Y-%m-%d %H:%M:%S') IS NOT NULL
               WHEN 'flag' THEN cell IN ('0', '1')
               WHEN 'uuid' THEN regexp_full_match(
                   lower(if(cell LIKE '{%}', cell[2:-2], cell)), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
               WHEN 'node' THEN regexp_full_match(cell, '([0-9a-fA-F]{2})*')
           END AS fits
    FROM split JOIN ${extract_fields} USING (folder)
)
SELECT folder, file_name, line_no, line_text, f,
       CASE WHEN len(f) <> max(width) THEN 'field_count'
            WHEN bool_or(cell IS NULL AND kind NOT LIKE '%?') THEN 'missing_value'
            WHEN bool_or(cell IS NOT NULL AND NOT fits) THEN 'bad_value'
            WHEN bool_or(length(cell) > try_cast(regexp_extract(kind, '\d+') AS INTEGER)) THEN 'too_long'
            WHEN NOT CASE
                WHEN folder = 'BillOfMaterials' THEN f[5]::TIMESTAMP > f[4]::TIMESTAMP
                    AND f[2]::BIGINT <> f[3]::BIGINT AND f[8]::DOUBLE >= 1
                    AND if(f[2] IS NULL, f[7]::INTEGER = 0 AND f[8]::DOUBLE = 1, f[7]::INTEGER >= 1)
                WHEN folder = 'Document' THEN f[10]::INTEGER BETWEEN 1 AND 3
                WHEN folder = 'ProductReview' THEN f[6]::INTEGER BETWEEN 1 AND 5
                WHEN folder = 'PurchaseOrderHeader' THEN f[3]::INTEGER BETWEEN 1 AND 4
                    AND f[8]::TIMESTAMP >= f[7]::TIMESTAMP AND least(f[9]::DOUBLE, f[10]::DOUBLE, f[11]::DOUBLE) >= 0
                WHEN folder = 'PurchaseOrderDetail' THEN f[4]::INTEGER > 0
                    AND least(f[6]::DOUBLE, f[8]::DOUBLE, f[9]::DOUBLE) >= 0
                WHEN folder LIKE 'TransactionHistory%' THEN upper(f[6]) IN ('W', 'S', 'P')
                WHEN folder = 'WorkOrder' THEN f[3]::INTEGER > 0 AND f[5]::INTEGER >= 0
                    AND f[7]::TIMESTAMP >= f[6]::TIMESTAMP
            END THEN 'rule'
       END AS reason
FROM cells GROUP BY folder, file_name, line_no, line_text, f
