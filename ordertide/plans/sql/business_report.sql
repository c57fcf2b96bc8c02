select 'total_revenue' as section, '' as item, cast(coalesce(sum(total_amount), 0) as decimal(20,2)) as value from order_file
union all select 'total_orders', '', cast(count(*) as decimal(20,2)) from order_file
union all select 'average_order_value', '', cast(cast(case when count(total_amount) = 0 then null else cast(sign(sum(total_amount)) * ((2 * abs(cast(sum(total_amount) * 100 as hugeint)) + count(total_amount)) // (2 * count(total_amount))) as decimal(18,0)) * 0.01::decimal(3,2) end as decimal(10,2)) as decimal(20,2)) from order_file
union all select * from (
    select 'top_products', product, cast(coalesce(sum(quantity), 0) as decimal(20,2))
    from order_file where product is not null group by product
    order by coalesce(sum(quantity), 0) desc, product limit 5)
union all select 'city_revenue', city, cast(coalesce(sum(total_amount), 0) as decimal(20,2)) from order_file where city is not null group by city
union all select 'payment_methods', payment_method, cast(count(*) as decimal(20,2)) from order_file where payment_method is not null group by payment_method
