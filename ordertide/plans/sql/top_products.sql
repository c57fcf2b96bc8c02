select product, cast(coalesce(sum(quantity), 0) as bigint) as quantity,
       cast(row_number() over (order by coalesce(sum(quantity), 0) desc, product) as integer) as rank
from order_file where product is not null group by product
order by rank limit 5
