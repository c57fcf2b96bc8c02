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
bought as (select distinct customer_id, product from stored where customer_id is not null and product is not null),
everyone as (select count(distinct customer_id) as n from bought),
buyers as (select product, count(*) as n from bought group by product)
select a.product as product_a, b.product as product_b, count(*) as customers,
       count(*) * any_value(everyone.n) / (any_value(pa.n)::double * any_value(pb.n)) as lift
from bought a
join bought b on a.customer_id = b.customer_id and a.product < b.product
join buyers pa on pa.product = a.product
join buyers pb on pb.product = b.product
cross join everyone
group by a.product, b.product
having 100 * count(*) >= any_value(everyone.n)
