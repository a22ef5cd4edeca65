SELECT category, return_reason, count(*) AS returned_lines, CAST(sum(quantity) AS BIGINT) AS returned_units,
       CAST(sum(CAST(total_price AS DECIMAL(18,6))) AS DOUBLE) AS returned_amount
FROM fact_orders WHERE is_returned GROUP BY category, return_reason
