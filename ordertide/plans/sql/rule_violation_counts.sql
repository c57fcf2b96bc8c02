select 'Invalid quantity' as rule, count(*) filter (where coalesce(not (quantity between 1 and 5), false)) as lines from order_file
union all select 'Invalid unit price', count(*) filter (where coalesce(unit_price <= 0, false)) from order_file
union all select 'Invalid delivery days', count(*) filter (where coalesce(not (delivery_days between 1 and 7), false)) from order_file
union all select 'Mismatched total amount', count(*) filter (where coalesce(abs(total_amount - quantity * unit_price) > 0.01, false)) from order_file
