SELECT customer, customer IN (SELECT customer FROM members) AS listed, plan_code, age, total_calls,
       avg_charge,
       CASE WHEN avg_charge > hi THEN 'Above avg' WHEN avg_charge < lo THEN 'Under avg'
            WHEN avg_charge IS NOT NULL THEN 'in avg' END AS charge_band,
       churned
FROM (SELECT customer FROM members UNION SELECT customer FROM messages WHERE customer IS NOT NULL)
LEFT JOIN members USING (customer)
LEFT JOIN (SELECT customer, sum(calls)::BIGINT AS total_calls FROM customer_calls GROUP BY customer)
     USING (customer)
LEFT JOIN (SELECT customer, avg(charge) AS avg_charge FROM customer_charges GROUP BY customer)
     USING (customer)
LEFT JOIN statuses USING (customer),
     fixed_band
