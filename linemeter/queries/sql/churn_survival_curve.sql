WITH lives AS (
    SELECT plan_code, has_left, days
    FROM (SELECT customer, bool_or(churned) AS has_left,
                 coalesce(min(usage_day) FILTER (churned), max(usage_day)) - min(usage_day) AS days
          FROM customer_flags GROUP BY customer)
    LEFT JOIN members USING (customer)
),
steps AS (
    SELECT plan_code, days::INT AS duration_days, count(*) AS churned_count,
           (SELECT count(*) FROM lives AS other
            WHERE other.plan_code IS NOT DISTINCT FROM lives.plan_code AND other.days >= lives.days)
               AS at_risk
    FROM lives WHERE has_left GROUP BY plan_code, days
)
SELECT plan_code, duration_days, at_risk, churned_count,
       product(1 - churned_count / at_risk) OVER (PARTITION BY plan_code ORDER BY duration_days)
           AS survival
FROM steps
