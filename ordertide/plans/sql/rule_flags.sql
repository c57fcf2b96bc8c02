with lines as (select * from order_file qualify row_number() over (partition by line_no) = 1)
select line_no, coalesce(not (quantity between 1 and 5), false) as bad_quantity, coalesce(unit_price <= 0, false) as bad_unit_price,
       coalesce(not (delivery_days between 1 and 7), false) as bad_delivery_days, coalesce(abs(total_amount - quantity * unit_price) > 0.01, false) as bad_total
from lines
