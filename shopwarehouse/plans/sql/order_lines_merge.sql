SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_pct, total_price, return_status,
       return_reason, landing_day
FROM current_lines
