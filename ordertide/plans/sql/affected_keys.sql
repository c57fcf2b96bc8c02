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
conformed as (
    select r.batch_id, r.line_no, r.landed_at,
        case when (r.order_id is not null and r.order_id <> '') then try_cast(nullif(regexp_extract(r.order_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') as bigint) end as order_id,
        case when (r.customer_id is not null and r.customer_id <> '') then try_cast(nullif(regexp_extract(r.customer_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') as bigint) end as customer_id,
        case when (r.customer_name is not null and r.customer_name <> '') then r.customer_name end as customer_name,
        case when (r.product is not null and r.product <> '') then r.product end as product,
        case when (r.category is not null and r.category <> '') then r.category end as category,
        case when (r.quantity is not null and r.quantity <> '') and try_cast(nullif(regexp_extract(r.quantity, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)) = floor(try_cast(nullif(regexp_extract(r.quantity, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18))) and try_cast(nullif(regexp_extract(r.quantity, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)) between -2147483648 and 2147483647 then cast(try_cast(nullif(regexp_extract(r.quantity, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)) as integer) end as quantity,
        case when (r.unit_price is not null and r.unit_price <> '') then try_cast(round(try_cast(nullif(regexp_extract(r.unit_price, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)), 2) as decimal(10,2)) end as unit_price,
        case when (r.total_amount is not null and r.total_amount <> '') then try_cast(round(try_cast(nullif(regexp_extract(r.total_amount, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)), 2) as decimal(10,2)) end as total_amount,
        case when (r.city is not null and r.city <> '') then r.city end as city,
        case when (r.payment_method is not null and r.payment_method <> '') then r.payment_method end as payment_method,
        case when (r.order_date is not null and r.order_date <> '') and regexp_full_match(r.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then cast(try_strptime(r.order_date, '%Y-%m-%d') as date) end as order_date,
        case when (r.delivery_days is not null and r.delivery_days <> '') and try_cast(nullif(regexp_extract(r.delivery_days, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)) = floor(try_cast(nullif(regexp_extract(r.delivery_days, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18))) and try_cast(nullif(regexp_extract(r.delivery_days, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)) between -2147483648 and 2147483647 then cast(try_cast(nullif(regexp_extract(r.delivery_days, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)) as integer) end as delivery_days,
        r.order_id as raw_order_id,
        r.customer_id as raw_customer_id,
        r.customer_name as raw_customer_name,
        r.product as raw_product,
        r.category as raw_category,
        r.quantity as raw_quantity,
        r.unit_price as raw_unit_price,
        r.total_amount as raw_total_amount,
        r.city as raw_city,
        r.payment_method as raw_payment_method,
        r.order_date as raw_order_date,
        r.delivery_days as raw_delivery_days,
        array_to_string(list_filter([case when ((r.order_id is not null and r.order_id <> '') and (case when (r.order_id is not null and r.order_id <> '') then try_cast(nullif(regexp_extract(r.order_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') as bigint) end) is null) or not (r.order_id is not null and r.order_id <> '') then 'order_id' end, case when ((r.customer_id is not null and r.customer_id <> '') and (case when (r.customer_id is not null and r.customer_id <> '') then try_cast(nullif(regexp_extract(r.customer_id, '^\s*([+-]?[0-9]+)\s*$', 1), '') as bigint) end) is null) then 'customer_id' end, case when ((r.customer_name is not null and r.customer_name <> '') and length(r.customer_name) > 100) then 'customer_name' end, case when ((r.product is not null and r.product <> '') and length(r.product) > 50) then 'product' end, case when ((r.category is not null and r.category <> '') and length(r.category) > 50) then 'category' end, case when ((r.quantity is not null and r.quantity <> '') and (case when (r.quantity is not null and r.quantity <> '') and try_cast(nullif(regexp_extract(r.quantity, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)) = floor(try_cast(nullif(regexp_extract(r.quantity, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18))) and try_cast(nullif(regexp_extract(r.quantity, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)) between -2147483648 and 2147483647 then cast(try_cast(nullif(regexp_extract(r.quantity, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)) as integer) end) is null) or not (r.quantity is not null and r.quantity <> '') then 'quantity' end, case when ((r.unit_price is not null and r.unit_price <> '') and (case when (r.unit_price is not null and r.unit_price <> '') then try_cast(round(try_cast(nullif(regexp_extract(r.unit_price, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)), 2) as decimal(10,2)) end) is null) or not (r.unit_price is not null and r.unit_price <> '') then 'unit_price' end, case when ((r.total_amount is not null and r.total_amount <> '') and (case when (r.total_amount is not null and r.total_amount <> '') then try_cast(round(try_cast(nullif(regexp_extract(r.total_amount, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)), 2) as decimal(10,2)) end) is null) or not (r.total_amount is not null and r.total_amount <> '') then 'total_amount' end, case when ((r.city is not null and r.city <> '') and length(r.city) > 50) or not (r.city is not null and r.city <> '') then 'city' end, case when ((r.payment_method is not null and r.payment_method <> '') and length(r.payment_method) > 50) then 'payment_method' end, case when ((r.order_date is not null and r.order_date <> '') and (case when (r.order_date is not null and r.order_date <> '') and regexp_full_match(r.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then cast(try_strptime(r.order_date, '%Y-%m-%d') as date) end) is null) or not (r.order_date is not null and r.order_date <> '') then 'order_date' end, case when ((r.delivery_days is not null and r.delivery_days <> '') and (case when (r.delivery_days is not null and r.delivery_days <> '') and try_cast(nullif(regexp_extract(r.delivery_days, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)) = floor(try_cast(nullif(regexp_extract(r.delivery_days, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18))) and try_cast(nullif(regexp_extract(r.delivery_days, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)) between -2147483648 and 2147483647 then cast(try_cast(nullif(regexp_extract(r.delivery_days, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') as decimal(38,18)) as integer) end) is null) or not (r.delivery_days is not null and r.delivery_days <> '') then 'delivery_days' end], lambda x: x is not null), ', ') as malformed_fields
    from landing_orders r
),
classified as (
    select c.*, (s.order_id is not null) as existing, case when malformed_fields <> '' then 'Malformed: ' || malformed_fields else array_to_string(list_filter([case when coalesce(not (quantity between 1 and 5), false) then 'Invalid quantity' end, case when coalesce(unit_price <= 0, false) then 'Invalid unit price' end, case when coalesce(not (delivery_days between 1 and 7), false) then 'Invalid delivery days' end, case when coalesce(abs(total_amount - quantity * unit_price) > 0.01, false) then 'Mismatched total amount' end], lambda x: x is not null), '; ') end as reason
    from conformed c left join (select order_id from stored) s on c.order_id = s.order_id
),
firsts as (
    select order_id, batch_id as first_batch, line_no as first_line
    from classified where not existing and reason = ''
    qualify row_number() over (partition by order_id order by batch_id, line_no) = 1
),
judged as (
    select k.*, f.first_batch, f.first_line,
           case when k.existing then 'existing' when k.reason = '' then 'valid' else 'rejected' end as outcome,
           case when k.existing or coalesce(f.first_batch < k.batch_id, false) then 'existing'
                when k.reason = '' then 'valid' else 'rejected' end as seq_outcome
    from classified k left join firsts f on k.order_id = f.order_id
),
inserted as (
    select j.* from judged j
    where outcome = 'valid' and batch_id = first_batch and line_no = first_line
    qualify row_number() over (partition by order_id) = 1
)
select distinct 'date' as kind, strftime(order_date, '%Y-%m-%d') as item from judged where outcome = 'valid'
union all select distinct 'city', city from judged where outcome = 'valid'
