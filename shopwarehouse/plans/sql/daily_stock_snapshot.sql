WITH d AS (
  SELECT l.product_id, l.movement_date, count(*) AS movements, sum(l.quantity) AS net
  FROM stock_ledger l JOIN stg_products p ON l.product_id = p.product_id
  WHERE p.inventory_qty IS NOT NULL AND l.movement_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT product_id, unnest(generate_series(min(movement_date), (SELECT max(movement_date) FROM d), INTERVAL 1 DAY))::DATE AS snapshot_date
      FROM d GROUP BY product_id)
SELECT g.product_id, g.snapshot_date, coalesce(d.movements, 0) AS movements,
       CAST(p.inventory_qty + coalesce(sum(d.net) OVER (PARTITION BY g.product_id ORDER BY g.snapshot_date), 0) AS BIGINT) AS closing_stock
FROM g LEFT JOIN d ON d.product_id = g.product_id AND d.movement_date = g.snapshot_date
JOIN stg_products p ON p.product_id = g.product_id
