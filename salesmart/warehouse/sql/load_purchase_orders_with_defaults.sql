WITH delivered AS (
    SELECT *, string_split(line_text, chr(9)) AS cells,
           ['', '0', '1', '', '', '', '2014-07-01 00:00:00', '', '0', '0', '0', '', '2014-07-01 00:00:00'] AS defaults
    FROM ${lines} WHERE folder = 'PurchaseOrderHeader' AND len(cells) = 13
), records AS (
    SELECT folder, file_name, line_no,
           array_to_string([if(cells[i] = '', defaults[i], cells[i]) FOR i IN range(1, 14)], chr(9)) AS line_text
    FROM delivered
), checked AS MATERIALIZED (SELECT * FROM ${checked_records} WHERE reason IS NULL)
SELECT f[1]::BIGINT AS purchaseorderid, f[2]::SMALLINT AS revisionnumber, f[3]::SMALLINT AS status,
       f[4]::BIGINT AS employeeid, f[5]::BIGINT AS vendorid, f[6]::BIGINT AS shipmethodid,
       f[7]::TIMESTAMP AS orderdate, f[8]::TIMESTAMP AS shipdate, f[9]::DECIMAL(19, 4) AS subtotal,
       f[10]::DECIMAL(19, 4) AS taxamt, f[11]::DECIMAL(19, 4) AS freight,
       (subtotal + taxamt + freight)::DECIMAL(38, 4) AS totaldue, f[13]::TIMESTAMP AS modifieddate,
       len([i FOR i IN range(1, 14) IF cells[i] = '' AND defaults[i] <> ''])::INTEGER AS defaults_used
FROM checked JOIN delivered USING (file_name, line_no)
