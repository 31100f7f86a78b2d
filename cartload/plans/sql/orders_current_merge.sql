-- uses: current_order_versions
SELECT * EXCLUDE (seq, is_paged) FROM current_order_versions
