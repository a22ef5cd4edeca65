SELECT order_item_id, landing_day, reason FROM (
  SELECT l.order_item_id, l.landing_day,
         CASE WHEN o.order_id IS NULL THEN 'unknown_order'
              WHEN p.product_id IS NULL THEN 'unknown_product'
              WHEN l.quantity IS NULL OR l.quantity <= 0 OR l.quantity <> floor(l.quantity) THEN 'bad_quantity'
              WHEN l.unit_price IS NULL OR l.discount_pct IS NULL OR l.total_price IS NULL THEN 'missing_price'
              WHEN l.return_status IS NULL OR l.return_status NOT IN ('not_returned', 'returned', 'refunded') THEN 'bad_status'
         END AS reason
  FROM current_lines l
  LEFT JOIN (SELECT DISTINCT order_id FROM stg_orders) o ON l.order_id = o.order_id
  LEFT JOIN (SELECT DISTINCT product_id FROM stg_products) p ON l.product_id = p.product_id)
WHERE reason IS NOT NULL
