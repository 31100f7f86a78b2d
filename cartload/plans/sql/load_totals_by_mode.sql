-- Each load's outcome with the table's size afterwards, if only the runs of its mode took place.
-- uses: load_outcomes
SELECT
    run_mode, batch_id, table_name, status, rows_written,
    sum(rows_written) OVER (PARTITION BY run_mode, table_name, era ORDER BY batch_id)::BIGINT
        AS rows_total
FROM (
    SELECT *, sum(replaces::INTEGER) OVER (PARTITION BY run_mode, table_name ORDER BY batch_id) AS era
    FROM load_outcomes
)
