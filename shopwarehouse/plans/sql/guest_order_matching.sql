-- Shoppers whose address, city and state equal the order's, counted per order.
WITH addresses AS (
  SELECT DISTINCT order_id, shipping_address, shipping_city, shipping_state FROM shop_orders WHERE customer_id IS NULL)
SELECT o.order_id, o.order_date, o.total_amount, count(DISTINCT s.customer_id) AS matched_shoppers,
       CASE WHEN count(DISTINCT s.customer_id) = 1 THEN max(s.customer_id) END AS customer_id
FROM stg_orders o JOIN addresses a USING (order_id)
LEFT JOIN shoppers s ON s.address = a.shipping_address AND s.city = a.shipping_city AND s.state = a.shipping_state
GROUP BY o.order_id, o.order_date, o.total_amount
