SELECT product_id, order_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(total_price AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
       CASE WHEN count(*) FILTER (WHERE is_returned) = 0 THEN 0
            ELSE CAST(sum(quantity) FILTER (WHERE is_returned) AS BIGINT) END AS returned_units
FROM fact_orders GROUP BY product_id, order_date
