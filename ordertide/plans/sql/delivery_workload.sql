with stored as (
    select order_id, customer_id, customer_name, product, category, quantity, unit_price,
           total_amount, city, payment_method, order_date, delivery_days
    from order_file
    where order_id is not null and order_date is not null and city is not null
      and quantity is not null and unit_price is not null and total_amount is not null
      and delivery_days is not null
      and coalesce(length(customer_name) <= 100, true)
      and coalesce(length(product) <= 50, true)
      and coalesce(length(category) <= 50, true)
      and coalesce(length(city) <= 50, true)
      and coalesce(length(payment_method) <= 50, true)
    qualify row_number() over (partition by order_id order by line_no) = 1
),
spread as (
    select city, cast(order_date + cast(n as integer) as date) as day, n = delivery_days as is_due, total_amount
    from stored, range(0, 8) days(n)
    where delivery_days between 1 and 7 and n <= delivery_days
)
select city, day, count(*) filter (is_due) as due, count(*) filter (not is_due) as under_way,
       cast(coalesce(sum(total_amount) filter (is_due), 0) as decimal(20,2)) as due_value
from spread group by city, day
