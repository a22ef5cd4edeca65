WITH daily AS (
  SELECT product_id, order_date, CAST(sum(quantity) AS DOUBLE) AS units FROM fact_orders
  WHERE order_date >= DATE '2026-07-01' - 56 AND order_date < DATE '2026-07-01' GROUP BY 1, 2),
stock AS (
  SELECT product_id, -sum(quantity) / 56.0 AS stock_rate FROM distinct_moves
  WHERE movement_type = 'sale' AND CAST(movement_date AS DATE) >= DATE '2026-07-01' - 56
    AND CAST(movement_date AS DATE) < DATE '2026-07-01' AND product_id IS NOT NULL GROUP BY 1),
hist AS (
  SELECT product_id, sum(units) / 56.0 AS hist_rate,
         sum(units) FILTER (WHERE order_date >= DATE '2026-07-01' - 14) / 14.0 AS recent_rate
  FROM daily GROUP BY 1),
dow AS (SELECT product_id, dayofweek(order_date) + 1 AS dow, sum(units) / 8.0 AS dow_mean FROM daily GROUP BY 1, 2),
base AS (
  SELECT p.product_id, h.hist_rate,
         CASE WHEN h.hist_rate IS NOT NULL THEN (coalesce(h.recent_rate, 0) + h.hist_rate) / 2
              ELSE greatest(s.stock_rate, 0) END AS level,
         CASE WHEN h.hist_rate IS NOT NULL THEN 'orders' ELSE 'stock_moves' END AS source
  FROM (SELECT product_id FROM hist UNION SELECT product_id FROM stock) p
  LEFT JOIN hist h ON p.product_id = h.product_id LEFT JOIN stock s ON p.product_id = s.product_id),
days AS (SELECT b.*, unnest(generate_series(DATE '2026-07-01', DATE '2026-07-01' + 27, INTERVAL 1 DAY))::DATE AS forecast_date FROM base b)
SELECT d.product_id, d.forecast_date, CAST(dayofweek(d.forecast_date) + 1 AS BIGINT) AS day_of_week,
       greatest(d.level * CASE WHEN d.source = 'orders'
                               THEN coalesce(coalesce(w.dow_mean, 0) / nullif(d.hist_rate, 0), 0) ELSE 1 END, 0) AS forecast_units,
       d.level, d.source
FROM days d LEFT JOIN dow w ON w.product_id = d.product_id AND w.dow = dayofweek(d.forecast_date) + 1
