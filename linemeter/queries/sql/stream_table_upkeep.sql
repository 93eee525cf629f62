SELECT customer, count(*) AS message_count, sum(remaining)::BIGINT AS remaining_sum,
       sum(calls)::BIGINT AS total_calls
FROM calls GROUP BY 1
