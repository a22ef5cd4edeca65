-- Brute force: the batch of every daily run, then the row of the last run that held each line.
WITH bounds AS (SELECT max(landing_day) AS last_day, min(landing_day) AS first_day
  FROM (SELECT landing_day FROM order_lines UNION ALL SELECT landing_day FROM shop_orders)),
runs AS (SELECT unnest(generate_series((SELECT first_day FROM bounds), (SELECT last_day FROM bounds), INTERVAL 1 DAY))::DATE AS d),
ver AS (
  SELECT r.d, l.* FROM runs r JOIN order_lines l ON l.landing_day <= r.d
  WHERE l.order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.d, l.order_item_id ORDER BY l.landing_day DESC NULLS LAST,
    l.order_id DESC NULLS LAST, l.product_id DESC NULLS LAST, l.quantity DESC NULLS LAST,
    l.unit_price DESC NULLS LAST, l.discount_pct DESC NULLS LAST, l.total_price DESC NULLS LAST,
    l.return_status DESC NULLS LAST, l.return_reason DESC NULLS LAST) = 1),
ord AS (
  SELECT DISTINCT r.d, o.order_id, o.customer_id, CAST(o.order_date AS DATE) AS order_date, o.status AS order_status,
         o.payment_method, o.shipping_cost
  FROM runs r JOIN shop_orders o ON o.landing_day <= r.d WHERE o.order_id IS NOT NULL),
batches AS (
  SELECT v.d, v.order_item_id, v.order_id, o.customer_id, v.product_id, p.category, p.brand, o.order_date,
         o.order_status, CAST(round(CAST(v.quantity AS DECIMAL(38,10)), 0) AS BIGINT) AS quantity, v.unit_price,
         v.discount_pct, v.total_price,
         p.cost_price * CAST(round(CAST(v.quantity AS DECIMAL(38,10)), 0) AS BIGINT) AS total_cost,
         v.total_price - p.cost_price * CAST(round(CAST(v.quantity AS DECIMAL(38,10)), 0) AS BIGINT) AS gross_profit,
         v.return_status, v.return_reason, o.payment_method, o.shipping_cost,
         coalesce(v.return_status <> 'not_returned', false) AS is_returned
  FROM ver v JOIN stg_products p ON v.product_id = p.product_id
  JOIN ord o ON o.d = v.d AND o.order_id = v.order_id
  WHERE v.d = (SELECT first_day FROM bounds) OR o.order_date >= v.d - 3)
SELECT * EXCLUDE (d) FROM batches
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY d DESC) = 1
