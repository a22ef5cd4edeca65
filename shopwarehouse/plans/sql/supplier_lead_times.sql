-- Running stock per product, and the next purchase row after each stock-out.
WITH moves AS (SELECT DISTINCT movement_id, product_id, movement_date, quantity, movement_type FROM depot_moves WHERE product_id IS NOT NULL),
running AS (
  SELECT *, coalesce(sum(quantity) OVER (w ROWS UNBOUNDED PRECEDING), 0) AS after, row_number() OVER w AS place
  FROM moves WINDOW w AS (PARTITION BY product_id ORDER BY movement_date NULLS FIRST, movement_id)),
emptied AS (
  SELECT s.product_id, CAST((SELECT arg_min(p.movement_date, p.place) FROM running p WHERE p.product_id = s.product_id AND p.place > s.place
                             AND p.movement_type = 'purchase') AS DATE) - CAST(s.movement_date AS DATE) AS lead_days
  FROM running s WHERE movement_type = 'sale' AND after <= 0 AND after - coalesce(quantity, 0) > 0)
SELECT product_id, count(*) AS stockouts, count(lead_days) AS restocked, avg(lead_days) AS mean_lead_days, max(lead_days) AS max_lead_days
FROM emptied GROUP BY product_id
