select count(*) as total_orders from order_file
