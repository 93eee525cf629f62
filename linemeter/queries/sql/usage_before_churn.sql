SELECT k::INT AS weeks_before, count(DISTINCT customer) AS customer_count, count(*) AS report_count,
       avg(calls) AS avg_calls
FROM customer_calls
JOIN (SELECT customer, min(ts) AS left_at FROM customer_flags WHERE churned GROUP BY customer)
     USING (customer)
JOIN range(1, 9) AS weeks(k)
  ON ts < left_at - to_hours(168 * (k - 1)) AND ts >= left_at - to_hours(168 * k)
GROUP BY k
