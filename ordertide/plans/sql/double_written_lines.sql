select line_no, any_value(order_id) as order_id, count(*) as copies
from order_file group by line_no having count(*) > 1
