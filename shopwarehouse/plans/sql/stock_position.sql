SELECT product_id, inventory_qty AS opening_stock, total_purchased + total_returned AS units_in,
       -total_sold AS units_out, net_inventory_change - total_purchased - total_sold - total_returned AS adjustments,
       inventory_qty + net_inventory_change AS closing_stock
FROM dim_products
