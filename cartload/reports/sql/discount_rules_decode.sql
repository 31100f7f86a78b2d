-- uses: catalog_rows
SELECT
    batch_id, discount_id, discount_type, value_type, value, target_type, allocation_method,
    customer_selection, minimum_purchase_amount, minimum_quantity
FROM catalog_rows
