-- uses: bulk_line_item_rows
SELECT * EXCLUDE (seq) FROM bulk_line_item_rows
