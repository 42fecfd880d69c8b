WITH records AS (SELECT * FROM ${lines} WHERE line_text <> '' AND folder <> 'ProductReview')
SELECT * FROM ${checked_records}
