SELECT plan_code, count(*) AS customer_days, sum(y) / nullif(sum(x), 0) AS charge_per_call,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT customer, usage_day, sum(calls)::DOUBLE AS x FROM customer_calls GROUP BY ALL)
JOIN (SELECT customer, usage_day, sum(charge) AS y FROM customer_charges GROUP BY ALL)
     USING (customer, usage_day)
LEFT JOIN members USING (customer)
GROUP BY plan_code
