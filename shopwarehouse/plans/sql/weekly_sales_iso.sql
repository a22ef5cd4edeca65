SELECT date_trunc('week', order_date)::DATE AS week_start,
       CAST(isoyear(order_date) AS BIGINT) AS iso_year, CAST(weekofyear(order_date) AS BIGINT) AS iso_week,
       category, count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(total_price AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(gross_profit AS DECIMAL(18,6))) AS DOUBLE) AS gross_profit
FROM fact_orders WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3, category
