SELECT row_number() OVER (ORDER BY lifetime_value DESC NULLS LAST, customer_id) AS rank,
       customer_id, first_name, last_name, lifetime_value, order_count
FROM dim_customers
QUALIFY rank <= 10
