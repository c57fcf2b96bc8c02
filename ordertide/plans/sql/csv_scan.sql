select batch_id, line_no, nullif(order_id, '') as order_id, nullif(customer_id, '') as customer_id, nullif(customer_name, '') as customer_name, nullif(product, '') as product, nullif(category, '') as category, nullif(quantity, '') as quantity, nullif(unit_price, '') as unit_price, nullif(total_amount, '') as total_amount, nullif(city, '') as city, nullif(payment_method, '') as payment_method, nullif(order_date, '') as order_date, nullif(delivery_days, '') as delivery_days
from (select * from landing_orders qualify row_number() over (partition by batch_id, line_no) = 1)
