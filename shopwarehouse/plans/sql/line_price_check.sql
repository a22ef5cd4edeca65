SELECT * FROM (
  SELECT order_item_id, quantity, unit_price, discount_pct, total_price,
         quantity * unit_price * (1 - discount_pct) AS expected_total,
         total_price - quantity * unit_price * (1 - discount_pct) AS difference
  FROM current_lines
  WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount_pct IS NOT NULL AND total_price IS NOT NULL)
WHERE abs(difference) > 0.005
