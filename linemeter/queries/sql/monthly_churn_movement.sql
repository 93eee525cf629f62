WITH states AS (
    SELECT month_start, customer,
           arg_max(churned, (ts, msg_partition, msg_offset)) FILTER (usage_month < month_start)
               AS was,
           arg_max(churned, (ts, msg_partition, msg_offset)) AS now
    FROM (SELECT unnest(generate_series(min(usage_month), max(usage_month), INTERVAL 1 MONTH))::DATE
                     AS month_start
          FROM customer_flags)
    JOIN customer_flags ON usage_month <= month_start
    GROUP BY month_start, customer
)
SELECT month_start AS usage_month,
       count(*) FILTER (NOT was) AS opening_active,
       count(*) FILTER (NOT was AND now) AS lost_count,
       count(*) FILTER (was AND NOT now) AS won_back_count,
       count(*) FILTER (was IS NULL AND NOT now) AS new_count,
       count(*) FILTER (NOT now) AS closing_active,
       lost_count / nullif(opening_active, 0) AS churn_rate
FROM states
GROUP BY month_start
