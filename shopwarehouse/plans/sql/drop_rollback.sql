-- The fact over all rows against the fact without the day that brought most lines.
WITH bad AS (SELECT landing_day FROM order_lines GROUP BY landing_day ORDER BY count(*) DESC, landing_day DESC LIMIT 1),
left_lines AS (
  SELECT * FROM order_lines WHERE order_item_id IS NOT NULL AND landing_day <> (SELECT landing_day FROM bad)
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY landing_day DESC) = 1),
left_orders AS (
  SELECT DISTINCT order_id, customer_id, CAST(order_date AS DATE) AS order_date, status, payment_method, shipping_cost
  FROM shop_orders WHERE landing_day <> (SELECT landing_day FROM bad)),
fact_after AS (
  SELECT l.order_item_id, l.order_id, o.customer_id, l.product_id, p.category, p.brand, o.order_date, o.status, r.quantity,
         l.unit_price, l.discount_pct, l.total_price, p.cost_price * r.quantity AS total_cost,
         l.total_price - p.cost_price * r.quantity AS gross_profit, l.return_status, l.return_reason, o.payment_method,
         o.shipping_cost, coalesce(l.return_status <> 'not_returned', false) AS is_returned
  FROM left_lines l JOIN left_orders o USING (order_id) JOIN stg_products p USING (product_id),
       LATERAL (SELECT CAST(round(CAST(l.quantity AS DECIMAL(38,10)), 0) AS BIGINT) AS quantity) r),
changed AS (
  SELECT order_date, order_item_id, bool_or(after) AS after, bool_or(NOT after) AS before
  FROM (SELECT true AS after, order_date, order_item_id FROM (SELECT * FROM fact_after EXCEPT SELECT * FROM fact_orders)
        UNION ALL
        SELECT false, order_date, order_item_id FROM (SELECT * FROM fact_orders EXCEPT SELECT * FROM fact_after))
  GROUP BY order_date, order_item_id)
SELECT order_date, count(*) FILTER (WHERE NOT after) AS removed_lines, count(*) FILTER (WHERE NOT before) AS added_lines,
       count(*) FILTER (WHERE after AND before) AS reverted_lines,
       (SELECT count(*) FROM fact_after f WHERE f.order_date IS NOT DISTINCT FROM c.order_date) AS fact_lines
FROM changed c GROUP BY order_date
