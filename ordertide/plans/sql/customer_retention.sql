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
months as (select distinct customer_id, date_trunc('month', order_date) as month from stored where customer_id is not null),
cohorts as (select customer_id, min(month) as cohort from months group by customer_id),
sizes as (select cohort, count(*) as n from cohorts group by cohort)
select cast(cohort as date) as cohort_month, cast(date_diff('month', cohort, month) as integer) as months_since,
       any_value(sizes.n) as cohort_size, count(*) as active, count(*) / any_value(sizes.n)::double as retention
from months join cohorts using (customer_id) join sizes using (cohort)
group by cohort, month
