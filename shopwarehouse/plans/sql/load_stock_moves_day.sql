SELECT * FROM stock_moves WHERE landing_day = (SELECT max(landing_day) FROM stock_moves)
