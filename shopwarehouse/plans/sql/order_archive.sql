-- Orders dated more than 365 days before the latest one are archived with all their lines.
WITH orders AS (
  SELECT order_id, CAST(min(order_date) AS DATE) AS day, count(*) AS copies FROM shop_orders GROUP BY order_id),
cutoff AS (SELECT max(day) - 365 AS day FROM orders),
placed AS (
  SELECT 'shop_orders' AS table_name, day, copies AS n FROM orders
  UNION ALL
  SELECT 'order_lines', o.day, 1 FROM order_lines l LEFT JOIN orders o USING (order_id))
SELECT table_name, CAST(date_trunc('month', day) AS DATE) AS order_month,
       CAST(coalesce(sum(n) FILTER (WHERE day < (SELECT day FROM cutoff)), 0) AS BIGINT) AS archived_rows,
       CAST(coalesce(sum(n) FILTER (WHERE day IS NULL OR day >= (SELECT day FROM cutoff)), 0) AS BIGINT) AS kept_rows
FROM placed GROUP BY 1, 2
