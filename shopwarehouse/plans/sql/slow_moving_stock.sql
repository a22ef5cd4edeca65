SELECT product_id, sales_status, inventory_qty + net_inventory_change AS stock_on_hand,
       (inventory_qty + net_inventory_change) * cost_price AS stock_value, days_since_creation
FROM dim_products
WHERE sales_status IN ('Cold', 'Never Sold') AND inventory_qty + net_inventory_change > 0
