with lines as (select * from order_file qualify row_number() over (partition by line_no) = 1)
select line_no, array_to_string(list_filter([case when coalesce(not (quantity between 1 and 5), false) then 'Invalid quantity' end, case when coalesce(unit_price <= 0, false) then 'Invalid unit price' end, case when coalesce(not (delivery_days between 1 and 7), false) then 'Invalid delivery days' end, case when coalesce(abs(total_amount - quantity * unit_price) > 0.01, false) then 'Mismatched total amount' end], lambda x: x is not null), '; ') as error_reason from lines
