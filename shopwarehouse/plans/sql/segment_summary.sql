SELECT lifecycle_stage, count(*) AS customers, sum(order_count) AS orders,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(total_revenue AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avg_revenue_per_customer
FROM customer_lifetime_value GROUP BY lifecycle_stage
