SELECT * FROM order_lines WHERE landing_day = (SELECT max(landing_day) FROM order_lines)
