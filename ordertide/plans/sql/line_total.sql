with lines as (select * from order_file qualify row_number() over (partition by line_no) = 1)
select line_no, cast(quantity * unit_price as decimal(21,2)) as line_total from lines
