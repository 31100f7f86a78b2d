-- uses: incremental_line_item_rows
SELECT * EXCLUDE (seq, place) FROM incremental_line_item_rows
