WITH rows AS (SELECT * FROM fact_orders WHERE order_date IS NOT NULL),
daily AS (
  SELECT order_date, category, CAST(sum(CAST(total_price AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
         count(DISTINCT order_id) AS order_count, count(*) AS lines, count(*) FILTER (WHERE is_returned) AS returned
  FROM rows GROUP BY order_date, category),
days AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM rows),
cats AS (SELECT DISTINCT category FROM rows),
grid AS (
  SELECT d.order_date, c.category, coalesce(x.revenue, 0) AS revenue,
         CAST(coalesce(x.order_count, 0) AS DOUBLE) AS order_count, x.returned::DOUBLE / x.lines AS return_rate
  FROM days d CROSS JOIN cats c
  LEFT JOIN daily x ON x.order_date = d.order_date AND x.category IS NOT DISTINCT FROM c.category),
stacked AS (
  SELECT order_date, category, 'revenue' AS metric, revenue AS value FROM grid
  UNION ALL SELECT order_date, category, 'order_count', order_count FROM grid
  UNION ALL SELECT order_date, category, 'return_rate', return_rate FROM grid),
scored AS (
  SELECT *, avg(value) OVER w AS baseline_mean, stddev_samp(value) OVER w AS baseline_std, count(value) OVER w AS history
  FROM stacked
  WINDOW w AS (PARTITION BY category, metric ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT order_date, category, metric, value, baseline_mean, baseline_std,
       (value - baseline_mean) / baseline_std AS z_score,
       CASE WHEN (value - baseline_mean) / baseline_std > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM scored
WHERE value IS NOT NULL AND history >= 14 AND baseline_std > 0 AND abs((value - baseline_mean) / baseline_std) > 3
