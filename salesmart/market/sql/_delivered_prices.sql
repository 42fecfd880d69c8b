SELECT file_name, line_no, regexp_replace(file_name, '\.csv$', '') AS symbol,
       CASE WHEN regexp_full_match(cells[1], '\d{4}-\d{2}-\d{2}') THEN try_cast(cells[1] AS DATE) END AS trade_date,
       numbers[2] AS open_price, numbers[3] AS high_price, numbers[4] AS low_price,
       numbers[5] AS close_price, numbers[6] AS adj_close,
       CASE WHEN regexp_full_match(cells[7], '-?\d+') THEN try_cast(cells[7] AS BIGINT) END AS volume
FROM (
    SELECT file_name, line_no, string_split(line_text, ',') AS cells,
           [CASE WHEN regexp_full_match(cell, '[-+.\deE]+') AND isfinite(try_cast(cell AS DOUBLE))
                 THEN try_cast(cell AS DOUBLE) END FOR cell IN string_split(line_text, ',')] AS numbers
    FROM ${lines}
    WHERE folder = 'hist' AND line_no > 1 AND line_text <> ''
)
