SELECT listing_no, feed_symbol, list_position, list_position - list_position % 3000 AS slice_offset,
       least(3000, listings - slice_offset) AS slice_size
FROM (
    SELECT *, row_number() OVER (ORDER BY listing_no) - 1 AS list_position, count(*) OVER () AS listings
    FROM symbol_directory WHERE test_issue = 'N'
)
