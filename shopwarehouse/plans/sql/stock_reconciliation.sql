SELECT l.product_id, p.product_id IS NOT NULL AS known_product, l.movements, l.final_balance, l.typed_total, l.untyped_total
FROM (SELECT product_id, count(*) AS movements,
             CAST(arg_max_null(running_inventory_balance, movement_sequence_num) AS BIGINT) AS final_balance,
             CAST(coalesce(sum(quantity) FILTER (WHERE movement_type IN ('purchase', 'sale', 'return', 'adjustment')), 0) AS BIGINT) AS typed_total,
             CAST(coalesce(sum(quantity) FILTER (WHERE movement_type IS NULL OR movement_type NOT IN ('purchase', 'sale', 'return', 'adjustment')), 0) AS BIGINT) AS untyped_total
      FROM stock_ledger GROUP BY product_id) l
LEFT JOIN stg_products p ON l.product_id = p.product_id
