select cast(case when count(total_amount) = 0 then null else cast(sign(sum(total_amount)) * ((2 * abs(cast(sum(total_amount) * 100 as hugeint)) + count(total_amount)) // (2 * count(total_amount))) as decimal(18,0)) * 0.01::decimal(3,2) end as decimal(10,2)) as average_order_value from order_file
