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
alike as (
    select order_id, customer_id, total_amount, order_date,
           lag(order_id) over same as previous_order_id, order_date - lag(order_date) over same as days_between
    from stored where customer_id is not null and product is not null
    window same as (partition by customer_id, product, quantity order by order_date, order_id)
)
select order_id, customer_id, previous_order_id, cast(days_between as integer) as days_between, total_amount
from alike where days_between <= 1
