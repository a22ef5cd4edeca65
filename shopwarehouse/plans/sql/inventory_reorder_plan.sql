WITH d AS (
  SELECT product_id, order_date, CAST(sum(quantity) AS DOUBLE) AS units FROM fact_orders
  WHERE order_date >= DATE '2026-07-01' - 28 AND order_date < DATE '2026-07-01' GROUP BY 1, 2),
s AS (SELECT product_id, sum(units) AS s1, sum(units * units) AS s2 FROM d GROUP BY 1),
r AS (
  SELECT p.product_id, p.category, p.is_active,
         CAST(coalesce(p.inventory_qty, 0) + p.net_inventory_change AS BIGINT) AS on_hand,
         coalesce(s.s1, 0) / 28.0 AS rate,
         sqrt(greatest((coalesce(s.s2, 0) - coalesce(s.s1, 0) * coalesce(s.s1, 0) / 28.0) / 27.0, 0)) AS std
  FROM dim_products p LEFT JOIN s ON p.product_id = s.product_id),
q AS (SELECT *, 1.65::DOUBLE * std * sqrt(7.0) AS safety FROM r)
SELECT product_id, category, is_active, on_hand AS stock_on_hand, rate AS daily_rate, std AS demand_std,
       CAST(7 AS BIGINT) AS lead_time_days, safety AS safety_stock, rate * 7 + safety AS reorder_point,
       on_hand <= rate * 7 + safety AS needs_reorder,
       CASE WHEN on_hand <= rate * 7 + safety THEN CAST(ceil(greatest(rate * 21 + safety - on_hand, 0)) AS BIGINT)
            ELSE 0 END AS reorder_qty,
       CASE WHEN rate > 0 THEN on_hand / rate END AS days_of_cover
FROM q
