SELECT discount_band, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(total_price AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(quantity * unit_price - total_price AS DECIMAL(18,6))) AS DOUBLE) AS discount_given,
       CAST(sum(CAST(gross_profit AS DECIMAL(18,6))) AS DOUBLE) AS gross_profit
FROM (SELECT *, CASE WHEN discount_pct = 0 THEN 'none'
                     WHEN discount_pct > 0 AND discount_pct <= 0.10 THEN 'up_to_10'
                     WHEN discount_pct > 0.10 AND discount_pct <= 0.20 THEN 'up_to_20'
                     WHEN discount_pct > 0.20 THEN 'above_20' END AS discount_band
      FROM fact_orders)
GROUP BY discount_band
