SELECT * FROM customer_lifetime_value
