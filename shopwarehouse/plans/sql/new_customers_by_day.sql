SELECT first_order_date, count(*) AS new_customers,
       CAST(sum(count(*)) OVER (ORDER BY first_order_date) AS BIGINT) AS cumulative_customers
FROM dim_customers WHERE first_order_date IS NOT NULL GROUP BY first_order_date
