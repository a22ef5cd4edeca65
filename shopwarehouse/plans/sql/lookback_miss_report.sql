WITH ld AS (SELECT order_item_id, min(landing_day) AS first_day, max(landing_day) AS latest_day FROM order_lines GROUP BY 1),
od AS (SELECT order_id, min(landing_day) AS order_day FROM shop_orders GROUP BY 1),
r AS (
  SELECT f.order_item_id, f.order_id, f.order_date, greatest(ld.first_day, od.order_day) AS available_day, ld.latest_day
  FROM fact_orders f JOIN ld ON f.order_item_id = ld.order_item_id JOIN od ON f.order_id = od.order_id
  WHERE f.order_date IS NOT NULL)
SELECT order_item_id, order_id, order_date, available_day,
       CAST(CASE WHEN available_day > order_date + 3 THEN available_day - order_date ELSE latest_day - order_date END AS BIGINT) AS days_late,
       CASE WHEN available_day > order_date + 3 THEN 'missing' ELSE 'stale' END AS kind
FROM r WHERE available_day > order_date + 3 OR latest_day > order_date + 3
