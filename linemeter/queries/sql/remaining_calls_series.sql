SELECT row_number() OVER (ORDER BY msg_partition, msg_offset) AS customer_id,
       remaining AS remaining_calls
FROM calls
