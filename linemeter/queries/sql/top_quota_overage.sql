SELECT usage_month,
       (row_number() OVER (PARTITION BY usage_month ORDER BY used_calls DESC, customer))::INT
           AS overage_rank,
       customer, used_calls, used_calls - 1000 AS overage_calls
FROM (SELECT customer, usage_month, sum(calls)::BIGINT AS used_calls
      FROM customer_calls GROUP BY ALL)
WHERE used_calls > 1000
QUALIFY overage_rank <= 100
