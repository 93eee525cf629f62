SELECT usage_month, plan_code, count(*) AS customer_count, sum(used)::BIGINT AS used_calls,
       count(*) FILTER (used > coalesce(call_quota, 1000)) AS over_count,
       sum(greatest(used - coalesce(call_quota, 1000), 0))::BIGINT AS overage_calls
FROM (SELECT customer, usage_month, sum(calls) AS used FROM customer_calls GROUP BY ALL)
LEFT JOIN members USING (customer)
GROUP BY usage_month, plan_code
