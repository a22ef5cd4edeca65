-- Rows of every model.
SELECT 'staging' AS layer, 'stg_customers' AS table_name, 'view' AS kind, count(*) AS row_count FROM stg_customers
UNION ALL SELECT 'staging', 'stg_orders', 'view', count(*) FROM stg_orders
UNION ALL SELECT 'staging', 'stg_order_items', 'view', count(*) FROM stg_order_items
UNION ALL SELECT 'staging', 'stg_products', 'view', count(*) FROM stg_products
UNION ALL SELECT 'staging', 'stg_inventory_movements', 'view', count(*) FROM stock_ledger
UNION ALL SELECT 'core', 'fact_orders', 'table', count(*) FROM fact_orders
UNION ALL SELECT 'core', 'dim_customers', 'table', count(*) FROM dim_customers
UNION ALL SELECT 'core', 'dim_products', 'table', count(*) FROM dim_products
UNION ALL SELECT 'finance', 'daily_sales', 'table', count(*) FROM daily_sales
UNION ALL SELECT 'marketing', 'customer_lifetime_value', 'table', count(*) FROM customer_lifetime_value
