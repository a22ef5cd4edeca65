WITH o AS (
  SELECT customer_id, order_date,
         order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_timestamp, order_id) AS gap
  FROM stg_orders WHERE is_guest = false AND customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT customer_id, count(*) AS orders, (max(order_date) - min(order_date))::DOUBLE / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS BIGINT) AS max_gap_days
FROM o GROUP BY customer_id HAVING count(*) >= 2
