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
measures as (
    select customer_id, max(order_date) as latest, count(*) as orders, sum(total_amount) as revenue
    from stored where customer_id is not null group by customer_id
)
select customer_id,
       cast(1 + 5 * (rank() over (order by latest) - 1) // count(*) over () as integer) as recency,
       cast(1 + 5 * (rank() over (order by orders) - 1) // count(*) over () as integer) as frequency,
       cast(1 + 5 * (rank() over (order by revenue) - 1) // count(*) over () as integer) as spend
from measures
