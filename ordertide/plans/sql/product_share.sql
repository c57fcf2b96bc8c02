select product, 100.0 * count(*) / sum(count(*)) over () as percentage,
       cast(row_number() over (order by count(*) desc, product) as integer) as rank
from order_file where product is not null group by product
