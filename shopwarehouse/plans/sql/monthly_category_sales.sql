WITH rows AS (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM fact_orders WHERE order_date IS NOT NULL),
months AS (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM rows),
cats AS (SELECT DISTINCT category FROM rows),
agg AS (SELECT month_start, category, count(*) AS lines, count(DISTINCT order_id) AS order_count,
               count(DISTINCT customer_id) AS customer_count,
               CAST(sum(CAST(total_price AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
               CAST(sum(CAST(total_cost AS DECIMAL(18,6))) AS DOUBLE) AS total_cost,
               CAST(sum(CAST(gross_profit AS DECIMAL(18,6))) AS DOUBLE) AS gross_profit
        FROM rows GROUP BY month_start, category)
SELECT m.month_start, c.category, coalesce(a.lines, 0) AS lines, coalesce(a.order_count, 0) AS order_count,
       coalesce(a.customer_count, 0) AS customer_count, coalesce(a.revenue, 0) AS revenue,
       coalesce(a.total_cost, 0) AS total_cost, coalesce(a.gross_profit, 0) AS gross_profit
FROM months m CROSS JOIN cats c
LEFT JOIN agg a ON a.month_start = m.month_start AND a.category IS NOT DISTINCT FROM c.category
