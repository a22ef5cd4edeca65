SELECT order_date, count(*) FILTER (WHERE is_guest = true) AS guest_orders,
       count(*) FILTER (WHERE is_guest = false) AS registered_orders,
       count(*) FILTER (WHERE is_guest IS NULL) AS unflagged_orders,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,6))) FILTER (WHERE is_guest = true) AS DOUBLE), 0) AS guest_amount,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,6))) FILTER (WHERE is_guest = false) AS DOUBLE), 0) AS registered_amount
FROM stg_orders WHERE order_date IS NOT NULL GROUP BY order_date
