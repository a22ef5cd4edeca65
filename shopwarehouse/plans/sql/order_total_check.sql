WITH per_order AS (
  SELECT order_id, sum(CAST(total_price AS DECIMAL(18,6))) AS lines_total, count(*) AS line_count
  FROM stg_order_items GROUP BY order_id),
r AS (
  SELECT o.order_id, o.order_status, o.total_amount,
         CASE WHEN o.order_status = 'completed'
              THEN CAST(round(coalesce(p.lines_total, 0) + CAST(o.shipping_cost AS DECIMAL(18,6)), 2) AS DOUBLE)
              ELSE 0 END AS expected_amount,
         coalesce(p.line_count, 0) AS line_count
  FROM stg_orders o LEFT JOIN per_order p ON o.order_id = p.order_id)
SELECT * FROM r WHERE total_amount IS NULL OR abs(total_amount - expected_amount) > 0.005
