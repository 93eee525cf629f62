SELECT customer, usage_month, count(*) AS report_count, sum(calls)::BIGINT AS used_calls,
       1000 - used_calls AS remaining_calls, used_calls > 1000 AS over_quota
FROM customer_calls
GROUP BY customer, usage_month
