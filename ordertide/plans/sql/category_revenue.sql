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
)
select category, count(*) as orders, cast(sum(quantity) as bigint) as units, cast(sum(total_amount) as decimal(20,2)) as revenue
from stored where category is not null group by category
