SELECT movement_date, category, movement_direction, count(*) AS movements,
       CAST(sum(absolute_quantity) AS BIGINT) AS units, CAST(sum(quantity) AS BIGINT) AS net_quantity
FROM stock_ledger GROUP BY movement_date, category, movement_direction
