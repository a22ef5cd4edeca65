-- The fact as known at the end of every month, built anew for each.
WITH span AS (SELECT date_trunc('month', max(d)) AS last FROM (SELECT max(landing_day) AS d FROM order_lines UNION ALL SELECT max(landing_day) FROM shop_orders)),
grid AS (
  SELECT CAST(m AS DATE) AS order_month, CAST(unnest(generate_series(m, (SELECT last FROM span), INTERVAL 1 MONTH)) AS DATE) AS known_month
  FROM (SELECT DISTINCT date_trunc('month', order_date) AS m FROM fact_orders WHERE order_date IS NOT NULL)),
known_lines AS (
  SELECT k.known_month, l.* FROM (SELECT DISTINCT known_month FROM grid) k JOIN order_lines l ON l.landing_day <= last_day(k.known_month)
  QUALIFY row_number() OVER (PARTITION BY k.known_month, l.order_item_id ORDER BY l.landing_day DESC) = 1),
landed AS (SELECT order_id, min(landing_day) AS day, any_value(CAST(order_date AS DATE)) AS order_date FROM shop_orders GROUP BY order_id),
known AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, l.known_month, l.total_price,
         coalesce(l.return_status <> 'not_returned', false) AS is_returned
  FROM known_lines l JOIN landed o ON o.order_id = l.order_id AND o.day <= last_day(l.known_month) JOIN stg_products USING (product_id)),
sums AS (
  SELECT g.order_month, g.known_month, count(k.known_month) AS fact_lines, coalesce(sum(CAST(total_price AS DECIMAL(18,6))), 0) AS revenue,
         coalesce(sum(CAST(total_price AS DECIMAL(18,6))) FILTER (WHERE is_returned), 0) AS returned
  FROM grid g LEFT JOIN known k ON k.order_month = g.order_month AND k.known_month = g.known_month GROUP BY ALL)
SELECT order_month, known_month, fact_lines, revenue::DOUBLE AS revenue, returned::DOUBLE AS returned_revenue,
       (revenue - lag(revenue) OVER (PARTITION BY order_month ORDER BY known_month))::DOUBLE AS revenue_change
FROM sums
