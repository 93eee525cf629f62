SELECT msg_partition, msg_offset, calls.customer, members.customer IS NOT NULL AS listed,
       coalesce(members.call_quota, 1000) AS call_quota, calls AS total_day_calls,
       coalesce(members.call_quota, 1000)::BIGINT - calls AS remaining_calls
FROM calls LEFT JOIN members ON calls.customer = members.customer
