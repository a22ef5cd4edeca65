WITH d AS (
  SELECT customer_id, order_date, count(*) AS orders FROM stg_orders
  WHERE is_guest = false AND customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d)
SELECT date_trunc('month', order_date)::DATE AS month_start, count(DISTINCT customer_id) AS reactivated_customers,
       CAST(sum(orders) AS BIGINT) AS returning_orders, avg(gap) AS mean_gap_days
FROM g WHERE gap > 90 GROUP BY 1
