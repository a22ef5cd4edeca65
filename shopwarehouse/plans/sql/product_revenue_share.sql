WITH total AS (SELECT CAST(sum(CAST(total_revenue AS DECIMAL(18,6))) AS DOUBLE) AS t FROM dim_products)
SELECT product_id, category, total_revenue, CASE WHEN t = 0 THEN NULL ELSE total_revenue / t END AS revenue_share
FROM dim_products, total
