select cast(coalesce(sum(total_amount), 0) as decimal(20,2)) as total_revenue from order_file
