-- Each amount from the model that holds it.
WITH totals AS (
  SELECT date_trunc('month', order_date) AS m, sum(CAST(total_amount AS DECIMAL(18,6))) AS order_amount,
         sum(CAST(shipping_cost AS DECIMAL(18,6))) FILTER (WHERE order_status = 'completed') AS shipping
  FROM stg_orders GROUP BY 1),
facts AS (
  SELECT date_trunc('month', order_date) AS m, sum(CAST(total_price AS DECIMAL(18,6))) AS revenue,
         sum(CAST(total_price AS DECIMAL(18,6))) FILTER (WHERE order_status IS DISTINCT FROM 'completed') AS not_completed
  FROM fact_orders GROUP BY 1),
unknown AS (
  SELECT date_trunc('month', o.order_date) AS m, sum(CAST(i.total_price AS DECIMAL(18,6))) AS revenue
  FROM stg_order_items i JOIN stg_orders o USING (order_id)
  WHERE o.order_status = 'completed' AND NOT EXISTS (FROM stg_products p WHERE p.product_id = i.product_id) GROUP BY 1),
mart AS (SELECT date_trunc('month', order_date) AS m, sum(net_revenue) AS revenue FROM daily_sales GROUP BY 1),
sums AS (
  SELECT CAST(t.m AS DATE) AS month_start, coalesce(order_amount, 0) AS a, coalesce(shipping, 0) AS s, coalesce(f.not_completed, 0) AS n,
         coalesce(u.revenue, 0) AS u, coalesce(f.revenue, 0) AS f, coalesce(k.revenue, 0) AS k
  FROM totals t LEFT JOIN facts f ON f.m IS NOT DISTINCT FROM t.m LEFT JOIN unknown u ON u.m IS NOT DISTINCT FROM t.m
  LEFT JOIN mart k ON k.m IS NOT DISTINCT FROM t.m)
SELECT month_start, a::DOUBLE AS order_amount, s::DOUBLE AS shipping, n::DOUBLE AS not_completed_revenue, u::DOUBLE AS unknown_product_revenue,
       round((f - (a - s + n - u))::DOUBLE, 6) AS unexplained, f::DOUBLE AS fact_revenue, round(f::DOUBLE - k, 6) AS mart_gap, k AS mart_net_revenue
FROM sums
