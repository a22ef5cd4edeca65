SELECT * EXCLUDE (landing_day) FROM shop_orders WHERE landing_day = (SELECT max(landing_day) FROM shop_orders)
