WITH checks AS (
  SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 'unique' AS check_name, 'error' AS severity,
         (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'shop_orders', 'order_id', 'not_null', 'error', (SELECT count(*) FROM shop_orders WHERE order_id IS NULL)
  UNION ALL SELECT 'shop_orders', 'order_date', 'not_null', 'error', (SELECT count(*) FROM shop_orders WHERE order_date IS NULL)
  UNION ALL SELECT 'shop_orders', 'status', 'accepted', 'error',
         (SELECT count(DISTINCT status) FROM shop_orders WHERE status NOT IN ('completed', 'processing', 'cancelled', 'returned'))
  UNION ALL SELECT 'products', 'product_id', 'unique', 'error',
         (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'products', 'product_id', 'not_null', 'error', (SELECT count(*) FROM products WHERE product_id IS NULL)
  UNION ALL SELECT 'products', 'category', 'accepted', 'error',
         (SELECT count(DISTINCT category) FROM products WHERE category NOT IN ('Electronics', 'Clothing', 'Home', 'Books', 'Beauty'))
  UNION ALL SELECT 'stock_moves', 'movement_id', 'unique', 'error',
         (SELECT count(*) FROM (SELECT movement_id FROM stock_moves WHERE movement_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stock_moves', 'movement_id', 'not_null', 'error', (SELECT count(*) FROM stock_moves WHERE movement_id IS NULL)
  UNION ALL SELECT 'stock_moves', 'product_id', 'not_null', 'error', (SELECT count(*) FROM stock_moves WHERE product_id IS NULL)
  UNION ALL SELECT 'stock_moves', 'movement_date', 'not_null', 'error', (SELECT count(*) FROM stock_moves WHERE movement_date IS NULL)
  UNION ALL SELECT 'stock_moves', 'quantity', 'not_null', 'error', (SELECT count(*) FROM stock_moves WHERE quantity IS NULL)
  UNION ALL SELECT 'stock_moves', 'movement_type', 'accepted', 'error',
         (SELECT count(DISTINCT movement_type) FROM stock_moves WHERE movement_type NOT IN ('purchase', 'sale', 'adjustment', 'return'))
  UNION ALL SELECT 'shoppers', 'customer_id', 'unique', 'error',
         (SELECT count(*) FROM (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'shoppers', 'customer_id', 'not_null', 'error', (SELECT count(*) FROM shoppers WHERE customer_id IS NULL)
  UNION ALL SELECT 'shoppers', 'email', 'not_null', 'error', (SELECT count(*) FROM shoppers WHERE email IS NULL)
  UNION ALL SELECT 'shoppers', 'join_date', 'not_null', 'error', (SELECT count(*) FROM shoppers WHERE join_date IS NULL)
  UNION ALL SELECT 'order_lines', 'order_item_id', 'not_null', 'error', (SELECT count(*) FROM order_lines WHERE order_item_id IS NULL)
  UNION ALL SELECT 'order_lines', 'order_id', 'not_null', 'error', (SELECT count(*) FROM order_lines WHERE order_id IS NULL)
  UNION ALL SELECT 'order_lines', 'product_id', 'not_null', 'error', (SELECT count(*) FROM order_lines WHERE product_id IS NULL)
  UNION ALL SELECT 'order_lines', 'quantity', 'not_null', 'error', (SELECT count(*) FROM order_lines WHERE quantity IS NULL)
  UNION ALL SELECT 'stg_orders', 'order_id', 'unique', 'error',
         (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', 'error', (SELECT count(*) FROM stg_orders WHERE order_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'order_status', 'accepted', 'error',
         (SELECT count(DISTINCT order_status) FROM stg_orders WHERE order_status NOT IN ('completed', 'processing', 'cancelled', 'returned'))
  UNION ALL SELECT 'stg_order_items', 'order_item_id', 'unique', 'error',
         (SELECT count(*) FROM (SELECT order_item_id FROM stg_order_items WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_order_items', 'order_item_id', 'not_null', 'error', (SELECT count(*) FROM stg_order_items WHERE order_item_id IS NULL)
  UNION ALL SELECT 'stg_order_items', 'order_id', 'not_null', 'error', (SELECT count(*) FROM stg_order_items WHERE order_id IS NULL)
  UNION ALL SELECT 'stg_order_items', 'product_id', 'not_null', 'error', (SELECT count(*) FROM stg_order_items WHERE product_id IS NULL)
  UNION ALL SELECT 'dim_products', 'product_id', 'unique', 'error',
         (SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_products', 'product_id', 'not_null', 'error', (SELECT count(*) FROM dim_products WHERE product_id IS NULL)
  UNION ALL SELECT 'dim_products', 'sales_status', 'accepted', 'error',
         (SELECT count(DISTINCT sales_status) FROM dim_products WHERE sales_status NOT IN ('Never Sold', 'Recently Sold', 'Warm', 'Cold'))
  UNION ALL SELECT 'dim_products', 'fact_orders_product_id', 'relationships', 'warn',
         (SELECT count(*) FROM dim_products d WHERE d.fact_orders_product_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM fact_orders f WHERE f.product_id = d.fact_orders_product_id))
  UNION ALL SELECT 'fact_orders', 'order_item_id', 'unique', 'error',
         (SELECT count(*) FROM (SELECT order_item_id FROM fact_orders WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_orders', 'order_item_id', 'not_null', 'error', (SELECT count(*) FROM fact_orders WHERE order_item_id IS NULL)
  UNION ALL SELECT 'fact_orders', 'gross_profit', 'not_null', 'error', (SELECT count(*) FROM fact_orders WHERE gross_profit IS NULL)
  UNION ALL SELECT 'dim_customers', 'customer_id', 'unique', 'error',
         (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null', 'error', (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)
  UNION ALL SELECT 'dim_customers', 'purchase_frequency_segment', 'accepted', 'error',
         (SELECT count(DISTINCT purchase_frequency_segment) FROM dim_customers
          WHERE purchase_frequency_segment NOT IN ('New', 'One-Time', 'Repeat', 'Loyal'))
)
SELECT table_name, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM checks
