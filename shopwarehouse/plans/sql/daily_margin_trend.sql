SELECT order_date, n AS net_revenue, p AS gross_profit, CASE WHEN n = 0 THEN NULL ELSE p / n END AS margin
FROM (SELECT order_date, CAST(sum(CAST(net_revenue AS DECIMAL(18,6))) AS DOUBLE) AS n,
             CAST(sum(CAST(gross_profit AS DECIMAL(18,6))) AS DOUBLE) AS p
      FROM daily_sales GROUP BY order_date)
