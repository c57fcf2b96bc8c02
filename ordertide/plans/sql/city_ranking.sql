select city, cast(coalesce(sum(total_amount), 0) as decimal(20,2)) as total_revenue,
       cast(row_number() over (order by coalesce(sum(total_amount), 0) desc, city) as integer) as rank
from order_file where city is not null group by city
