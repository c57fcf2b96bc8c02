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
select 'total_revenue' as section, '' as item, cast(coalesce(sum(total_amount), 0) as decimal(20,2)) as value from stored
union all select 'total_orders', '', cast(count(*) as decimal(20,2)) from stored
union all select 'average_order_value', '', cast(cast(case when count(total_amount) = 0 then null else cast(sign(sum(total_amount)) * ((2 * abs(cast(sum(total_amount) * 100 as hugeint)) + count(total_amount)) // (2 * count(total_amount))) as decimal(18,0)) * 0.01::decimal(3,2) end as decimal(10,2)) as decimal(20,2)) from stored
union all select * from (
    select 'top_products', product, cast(coalesce(sum(quantity), 0) as decimal(20,2))
    from stored where product is not null group by product
    order by coalesce(sum(quantity), 0) desc, product limit 5)
union all select 'city_revenue', city, cast(coalesce(sum(total_amount), 0) as decimal(20,2)) from stored where city is not null group by city
union all select 'payment_methods', payment_method, cast(count(*) as decimal(20,2)) from stored where payment_method is not null group by payment_method
