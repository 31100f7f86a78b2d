-- Walks down from the roots; whatever is never reached hangs on a cycle.
-- uses: latest_transactions
WITH RECURSIVE chains AS (
    SELECT
        transaction_id,
        transaction_id AS root_id,
        kind AS root_kind,
        0 AS depth,
        if(parent_id IS NULL, 'complete', 'parent_missing') AS chain_state
    FROM latest_transactions
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT transaction_id FROM latest_transactions)
    UNION ALL
    SELECT child.transaction_id, root_id, root_kind, depth + 1, chain_state
    FROM chains JOIN latest_transactions AS child ON child.parent_id = chains.transaction_id
)
SELECT transaction_id, root_id, root_kind, depth, coalesce(chain_state, 'cycle') AS chain_state
FROM latest_transactions LEFT JOIN chains USING (transaction_id)
