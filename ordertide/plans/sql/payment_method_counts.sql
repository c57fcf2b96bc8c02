select payment_method, count(*) as order_count,
       cast(row_number() over (order by count(*) desc, payment_method) as integer) as rank
from order_file where payment_method is not null group by payment_method
