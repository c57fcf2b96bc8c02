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
), daily as (
    select order_date, count(*) as total_orders, cast(sum(total_amount) as decimal(20,2)) as total_revenue,
           cast(case when count(*) = 0 then null else cast(sign(sum(total_amount)) * ((2 * abs(cast(sum(total_amount) * 100 as hugeint)) + count(*)) // (2 * count(*))) as decimal(18,0)) * 0.01::decimal(3,2) end as decimal(10,2)) as average_order_value
    from stored group by order_date
),
city as (select city, cast(sum(total_amount) as decimal(20,2)) as revenue from stored group by city),
d as (
    select 'daily_sales' as summary, strftime(coalesce(p.order_date, r.order_date), '%Y-%m-%d') as item,
           case when r.order_date is null then 'orphan' when p.order_date is null then 'missing'
                when p.total_orders is distinct from r.total_orders or p.total_revenue is distinct from r.total_revenue
                     or p.average_order_value is distinct from r.average_order_value then 'stale' end as kind,
           cast(p.total_revenue as decimal(20,2)) as stored_revenue, r.total_revenue as rebuilt_revenue
    from daily_sales_prior p full outer join daily r on p.order_date = r.order_date
),
c as (
    select 'city_revenue' as summary, coalesce(p.city, r.city) as item,
           case when r.city is null then 'orphan' when p.city is null then 'missing'
                when p.revenue is distinct from r.revenue then 'stale' end as kind,
           cast(p.revenue as decimal(20,2)) as stored_revenue, r.revenue as rebuilt_revenue
    from city_revenue_prior p full outer join city r on p.city = r.city
)
select * from d where kind is not null
union all
select * from c where kind is not null
