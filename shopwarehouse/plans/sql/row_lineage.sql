-- The first outcome that applies to each row.
WITH lines AS (
  SELECT landing_day, CASE
      WHEN row_number() OVER (PARTITION BY order_item_id, landing_day) > 1 THEN 'repeated'
      WHEN landing_day < max(landing_day) OVER (PARTITION BY order_item_id) THEN 'superseded'
      WHEN order_id NOT IN (SELECT order_id FROM stg_orders) THEN 'unknown_order'
      WHEN product_id NOT IN (SELECT product_id FROM stg_products) THEN 'unknown_product' ELSE 'in_fact' END AS outcome
  FROM order_lines),
orders AS (
  SELECT landing_day, CASE WHEN row_number() OVER (PARTITION BY order_id) > 1 THEN 'repeated'
                           WHEN order_id IN (SELECT order_id FROM fact_orders) THEN 'in_fact' ELSE 'no_fact_lines' END AS outcome
  FROM shop_orders),
moves AS (
  SELECT landing_day, CASE WHEN row_number() OVER (PARTITION BY movement_id) > 1 THEN 'repeated' ELSE 'in_ledger' END AS outcome
  FROM stock_moves)
SELECT 'order_lines' AS table_name, landing_day, outcome, count(*) AS row_count FROM lines GROUP BY ALL
UNION ALL SELECT 'shop_orders', landing_day, outcome, count(*) FROM orders GROUP BY ALL
UNION ALL SELECT 'stock_moves', landing_day, outcome, count(*) FROM moves GROUP BY ALL
