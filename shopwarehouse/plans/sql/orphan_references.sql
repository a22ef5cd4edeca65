SELECT 'stg_order_items' AS child_table, 'order_id' AS child_column, 'stg_orders' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT c.order_id) AS orphan_keys
FROM stg_order_items c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM stg_orders)
UNION ALL
SELECT 'stg_order_items', 'product_id', 'stg_products', count(*), count(DISTINCT c.product_id)
FROM stg_order_items c WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM stg_products)
UNION ALL
SELECT 'stg_orders', 'customer_id', 'stg_customers', count(*), count(DISTINCT c.customer_id)
FROM stg_orders c WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM stg_customers)
UNION ALL
SELECT 'stock_ledger', 'product_id', 'stg_products', count(*), count(DISTINCT c.product_id)
FROM stock_ledger c WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM stg_products)
