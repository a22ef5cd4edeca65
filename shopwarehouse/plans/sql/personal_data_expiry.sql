-- Orders after customers without an order or joining date in the last 365 days were erased.
WITH cutoff AS (SELECT CAST(max(order_date) AS DATE) - 365 AS day FROM shop_orders),
kept AS (
  SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL AND CAST(order_date AS DATE) >= (SELECT day FROM cutoff)
  UNION
  SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL AND join_date >= (SELECT day FROM cutoff)),
marked AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN coalesce(CAST(order_date AS DATE) < (SELECT day FROM cutoff), false)
                 ELSE customer_id NOT IN (SELECT customer_id FROM kept) END AS gone
  FROM shop_orders)
SELECT order_id, CASE WHEN NOT gone THEN customer_id END AS customer_id, is_guest, order_date, status, total_amount,
       CASE WHEN NOT gone THEN shipping_address END AS shipping_address, CASE WHEN NOT gone THEN shipping_city END AS shipping_city,
       CASE WHEN NOT gone THEN shipping_state END AS shipping_state, CASE WHEN NOT gone THEN shipping_zip END AS shipping_zip,
       payment_method, payment_status, shipping_cost, landing_day
FROM marked
