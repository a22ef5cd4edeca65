SELECT date_trunc('month', order_date)::DATE AS month_start, payment_method, payment_status, count(*) AS orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,6))) AS DOUBLE) AS amount
FROM stg_orders WHERE order_date IS NOT NULL GROUP BY 1, payment_method, payment_status
