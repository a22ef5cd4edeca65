-- Lines that differ between the full fact and the incrementally built one (EXCEPT takes two NULLs as equal).
-- uses fact_orders_incremental
WITH changed AS (
  SELECT order_date, order_item_id, bool_or(side = 'full') AS in_full, bool_or(side = 'stored') AS in_stored
  FROM (SELECT 'full' AS side, order_date, order_item_id
        FROM (SELECT * FROM fact_orders EXCEPT SELECT * FROM fact_orders_incremental)
        UNION ALL
        SELECT 'stored', order_date, order_item_id
        FROM (SELECT * FROM fact_orders_incremental EXCEPT SELECT * FROM fact_orders))
  GROUP BY order_date, order_item_id),
lines AS (SELECT order_date, count(*) AS fact_lines FROM fact_orders GROUP BY order_date)
SELECT c.order_date, count(*) FILTER (WHERE NOT in_stored) AS added_lines,
       count(*) FILTER (WHERE in_full AND in_stored) AS updated_lines,
       count(*) FILTER (WHERE NOT in_full) AS removed_lines, coalesce(any_value(l.fact_lines), 0) AS fact_lines
FROM changed c LEFT JOIN lines l ON c.order_date IS NOT DISTINCT FROM l.order_date
GROUP BY c.order_date
