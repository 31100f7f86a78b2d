-- One row per row that any load builds: its table, its stage's feed, its run and its id.
-- uses: orders_backfill_load, line_items_backfill_load, discounts_backfill_load
-- uses: refunds_backfill_load, orders_incremental_load, line_items_incremental_load
-- uses: discounts_incremental_load, refunds_incremental_load, customers_load, products_load
-- uses: variants_load, transaction_rows, catalog_rows, order_attributes_load
SELECT 'orders' AS table_name, 'bulk_orders' AS feed, batch_id, order_id AS id
FROM orders_backfill_load
UNION ALL SELECT 'line_items', 'bulk_orders', batch_id, line_item_id FROM line_items_backfill_load
UNION ALL SELECT 'discounts', 'bulk_orders', batch_id, order_id FROM discounts_backfill_load
UNION ALL SELECT 'refunds', 'bulk_refunds', batch_id, refund_id FROM refunds_backfill_load
UNION ALL SELECT 'orders', 'paged_orders', batch_id, order_id FROM orders_incremental_load
UNION ALL SELECT 'line_items', 'paged_orders', batch_id, line_item_id
FROM line_items_incremental_load
UNION ALL SELECT 'discounts', 'paged_orders', batch_id, order_id FROM discounts_incremental_load
UNION ALL SELECT 'refunds', 'paged_orders', batch_id, refund_id FROM refunds_incremental_load
UNION ALL SELECT 'customers', 'paged_customers', batch_id, customer_id FROM customers_load
UNION ALL SELECT 'products', 'product_pages', batch_id, product_id FROM products_load
UNION ALL SELECT 'variants', 'product_pages', batch_id, variant_id FROM variants_load
UNION ALL SELECT 'transactions', 'order_transactions', batch_id, transaction_id
FROM transaction_rows
UNION ALL SELECT 'discount_catalog', 'bulk_discounts', batch_id, discount_id FROM catalog_rows
UNION ALL SELECT 'order_attributes', 'bulk_attributes', batch_id, order_id
FROM order_attributes_load
