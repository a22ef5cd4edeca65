SELECT category, rank, product_id, total_revenue, order_count FROM (
  SELECT category, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id) AS rank,
         product_id, total_revenue, order_count FROM dim_products)
WHERE rank <= 5
