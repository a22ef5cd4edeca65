WITH d AS (
  SELECT 'shop_orders' AS table_name, CAST(landing_day - CAST(order_date AS DATE) AS BIGINT) AS days_late
  FROM shop_orders WHERE order_date IS NOT NULL
  UNION ALL
  SELECT 'stock_moves', CAST(landing_day - CAST(movement_date AS DATE) AS BIGINT) FROM stock_moves WHERE movement_date IS NOT NULL)
SELECT table_name, days_late, count(*) AS row_count,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM d GROUP BY table_name, days_late
