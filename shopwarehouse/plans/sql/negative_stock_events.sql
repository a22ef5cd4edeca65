WITH s AS (
  SELECT l.movement_id, l.product_id, l.movement_timestamp, l.movement_sequence_num,
         p.inventory_qty + coalesce(l.running_inventory_balance, 0) AS stock_after
  FROM stock_ledger l JOIN stg_products p ON l.product_id = p.product_id
  WHERE p.inventory_qty IS NOT NULL),
t AS (SELECT *, lag(stock_after) OVER (PARTITION BY product_id ORDER BY movement_sequence_num) AS prev_after FROM s)
SELECT movement_id, product_id, movement_timestamp, CAST(stock_after AS BIGINT) AS stock_after
FROM t WHERE stock_after < 0 AND (prev_after IS NULL OR prev_after >= 0)
