SELECT msg_partition, msg_offset, customer, usage_month, calls AS total_day_calls,
       (sum(calls) OVER so_far)::BIGINT AS used_so_far, 1000 - used_so_far AS remaining_calls
FROM customer_calls
WINDOW so_far AS (PARTITION BY customer, usage_month ORDER BY ts, msg_partition, msg_offset)
