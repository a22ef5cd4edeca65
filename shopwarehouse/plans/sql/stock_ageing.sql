-- Latest receipts first, row by row, until they make up the closing stock.
WITH held AS (
  SELECT p.product_id, p.cost_price, p.inventory_qty + coalesce((SELECT sum(quantity) FROM stock_ledger m WHERE m.product_id = p.product_id), 0) AS closing
  FROM stg_products p WHERE p.inventory_qty IS NOT NULL),
receipts AS (
  SELECT product_id, quantity, (SELECT max(movement_date) FROM stock_ledger) - movement_date AS age,
         coalesce(sum(quantity) OVER (PARTITION BY product_id ORDER BY movement_timestamp DESC NULLS LAST, movement_id DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
  FROM stock_ledger WHERE quantity > 0),
taken AS (
  SELECT product_id, CASE WHEN age <= 30 THEN 'up_to_30' WHEN age <= 90 THEN 'up_to_90' WHEN age > 90 THEN 'above_90' ELSE 'opening' END AS age_band,
         least(quantity, greatest(closing - newer, 0)) AS units
  FROM receipts JOIN held USING (product_id)),
every AS (
  SELECT product_id, age_band, units FROM taken
  UNION ALL
  SELECT product_id, 'opening', closing - coalesce((SELECT sum(units) FROM taken t WHERE t.product_id = h.product_id), 0) FROM held h WHERE closing > 0)
SELECT product_id, age_band, CAST(sum(units) AS BIGINT) AS units, sum(units) * any_value(cost_price) AS stock_value
FROM every JOIN held USING (product_id) GROUP BY product_id, age_band HAVING sum(units) > 0
