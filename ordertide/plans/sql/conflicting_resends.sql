with lines as (select * from order_file qualify row_number() over (partition by line_no) = 1),
per as (
    select order_id, count(*) as lines,
           count(*) over () as _n,
           min(line_no) as first_line_no,
           arg_min_null(total_amount, line_no) as first_total,
           arg_max_null(total_amount, line_no) as last_total
    from lines group by order_id
),
versions as (
    select order_id, count(*) as versions from (select distinct order_id, customer_id, customer_name, product, category, quantity, unit_price, total_amount, city, payment_method, order_date, delivery_days from lines) group by order_id
)
select p.order_id, p.lines, v.versions, p.first_line_no, p.first_total, p.last_total
from per p join versions v on p.order_id = v.order_id where v.versions >= 2
