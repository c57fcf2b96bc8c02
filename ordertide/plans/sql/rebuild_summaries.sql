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
select 'daily_sales' as summary, strftime(order_date, '%Y-%m-%d') as item, count(*) as total_orders,
       cast(sum(total_amount) as decimal(20,2)) as total_revenue, cast(case when count(*) = 0 then null else cast(sign(sum(total_amount)) * ((2 * abs(cast(sum(total_amount) * 100 as hugeint)) + count(*)) // (2 * count(*))) as decimal(18,0)) * 0.01::decimal(3,2) end as decimal(10,2)) as average_order_value
from stored group by order_date
union all
select 'city_revenue', city, null, cast(sum(total_amount) as decimal(20,2)), null from stored group by city
