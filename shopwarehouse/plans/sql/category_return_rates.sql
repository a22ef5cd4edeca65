SELECT category, count(*) AS lines, count(*) FILTER (WHERE is_returned) AS returned_lines,
       (count(*) FILTER (WHERE is_returned))::DOUBLE / count(*) AS return_rate
FROM fact_orders GROUP BY category
