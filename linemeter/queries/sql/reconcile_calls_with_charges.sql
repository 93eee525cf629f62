SELECT customer, usage_day, coalesce(reports, 0) AS calls_messages,
       coalesce(bills, 0) AS charge_messages, total_calls, total_charge,
       CASE WHEN bills IS NULL THEN 'no_charge' WHEN reports IS NULL THEN 'no_calls'
            ELSE 'count_differs' END AS finding
FROM (SELECT customer, usage_day, count(*) AS reports, sum(calls)::BIGINT AS total_calls
      FROM customer_calls GROUP BY ALL)
FULL JOIN (SELECT customer, usage_day, count(*) AS bills, sum(charge) AS total_charge
           FROM customer_charges GROUP BY ALL) USING (customer, usage_day)
WHERE reports IS DISTINCT FROM bills
