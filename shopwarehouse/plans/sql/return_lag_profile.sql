WITH r AS (
  SELECT order_item_id, min(landing_day) AS return_day FROM order_lines
  WHERE coalesce(return_status <> 'not_returned', false) GROUP BY 1),
d AS (
  SELECT f.category, CAST(r.return_day - f.order_date AS BIGINT) AS days_to_return
  FROM fact_orders f JOIN r ON f.order_item_id = r.order_item_id
  WHERE f.is_returned AND f.order_date IS NOT NULL)
SELECT category, days_to_return, count(*) AS returned_lines,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY category) AS share
FROM d GROUP BY category, days_to_return
