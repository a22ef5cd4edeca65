WITH v AS (SELECT DISTINCT order_item_id, landing_day, return_status FROM order_lines)
SELECT order_item_id, count(DISTINCT landing_day) AS versions, min(landing_day) AS first_landing_day,
       max(landing_day) AS last_landing_day, arg_min_null(return_status, landing_day) AS first_status,
       arg_max_null(return_status, landing_day) AS last_status
FROM v GROUP BY order_item_id HAVING count(DISTINCT landing_day) >= 2
