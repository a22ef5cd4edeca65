WITH m AS (
  SELECT l.product_id, date_trunc('month', l.movement_date)::DATE AS month_start,
         any_value(coalesce(p.inventory_qty, 0)) AS opening_qty,
         coalesce(sum(l.quantity) FILTER (WHERE l.movement_direction = 'Inbound'), 0) AS inbound,
         coalesce(-sum(l.quantity) FILTER (WHERE l.movement_direction = 'Outbound'), 0) AS outbound,
         coalesce(sum(l.quantity) FILTER (WHERE l.movement_direction NOT IN ('Inbound', 'Outbound')), 0) AS adjustments,
         coalesce(sum(l.quantity), 0) AS net
  FROM stock_ledger l JOIN stg_products p ON l.product_id = p.product_id
  WHERE l.movement_date IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, coalesce(sum(net) OVER (PARTITION BY product_id ORDER BY month_start
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM m)
SELECT product_id, month_start, CAST(opening_qty + before AS BIGINT) AS opening_stock, CAST(inbound AS BIGINT) AS inbound,
       CAST(outbound AS BIGINT) AS outbound, CAST(adjustments AS BIGINT) AS adjustments,
       CAST(opening_qty + before + net AS BIGINT) AS closing_stock
FROM w
