SELECT state, city, count(*) AS customers, count(order_count) AS ordering_customers,
       sum(order_count) AS orders, CAST(sum(CAST(lifetime_value AS DECIMAL(18,6))) AS DOUBLE) AS lifetime_value
FROM dim_customers GROUP BY state, city
