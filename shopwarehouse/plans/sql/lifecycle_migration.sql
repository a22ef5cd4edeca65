-- Every customer's stage at every month end, each from all orders dated by then.
WITH orders AS (
  SELECT customer_id, order_date, total_amount FROM stg_orders
  WHERE is_guest = false AND order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM stg_customers)),
months AS (
  SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM (SELECT date_trunc('month', min(order_date)) AS a, date_trunc('month', max(order_date)) AS b FROM orders)),
known AS (
  SELECT m.month_start, o.customer_id, last_day(m.month_start) - max(o.order_date) AS idle,
         CAST(sum(CAST(o.total_amount AS DECIMAL(18,6))) AS DOUBLE) AS spend
  FROM months m JOIN orders o ON o.order_date <= last_day(m.month_start) GROUP BY m.month_start, o.customer_id),
stages AS (
  SELECT month_start, customer_id,
         CASE WHEN idle <= 30 THEN CASE WHEN spend < 100 THEN 'Potential' WHEN spend < 500 THEN 'Loyal' ELSE 'Champion' END
              WHEN idle <= 90 AND (spend >= 100 OR spend IS NULL) THEN 'At Risk'
              WHEN idle > 90 AND (spend >= 500 OR spend IS NULL) THEN 'Can''t Lose' ELSE 'Low Priority' END AS stage
  FROM known)
SELECT s.month_start, e.stage AS from_stage, s.stage AS to_stage, count(*) AS customers
FROM stages s LEFT JOIN stages e ON e.customer_id = s.customer_id AND e.month_start = s.month_start - INTERVAL 1 MONTH
GROUP BY ALL
