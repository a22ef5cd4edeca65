SELECT category, units, gross_revenue, net_revenue, total_cost, gross_profit,
       CASE WHEN net_revenue = 0 THEN NULL ELSE gross_profit / net_revenue END AS margin
FROM (SELECT category, CAST(sum(total_items) AS BIGINT) AS units,
             CAST(sum(CAST(gross_revenue AS DECIMAL(18,6))) AS DOUBLE) AS gross_revenue,
             CAST(sum(CAST(net_revenue AS DECIMAL(18,6))) AS DOUBLE) AS net_revenue,
             CAST(sum(CAST(total_cost AS DECIMAL(18,6))) AS DOUBLE) AS total_cost,
             CAST(sum(CAST(gross_profit AS DECIMAL(18,6))) AS DOUBLE) AS gross_profit
      FROM daily_sales GROUP BY category)
