SELECT * FROM (
  SELECT 'shop_orders' AS table_name, landing_day, count(*) AS rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders s WHERE s.landing_day = t.landing_day)) AS repeated_rows
  FROM shop_orders t GROUP BY landing_day
  UNION ALL
  SELECT 'order_lines', landing_day, count(*),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines s WHERE s.landing_day = t.landing_day))
  FROM order_lines t GROUP BY landing_day
  UNION ALL
  SELECT 'stock_moves', landing_day, count(*),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_moves s WHERE s.landing_day = t.landing_day))
  FROM stock_moves t GROUP BY landing_day)
WHERE repeated_rows > 0
