SELECT customer, plan_code, last_seen,
       ((epoch_us(newest) - epoch_us(last_seen)) // 86400000000)::INT AS silent_days
FROM members
LEFT JOIN statuses USING (customer)
LEFT JOIN (SELECT customer, max(ts) AS last_seen FROM calls GROUP BY customer) USING (customer),
     (SELECT max(ts) AS newest FROM calls)
WHERE churned IS NOT TRUE AND (last_seen IS NULL OR last_seen < newest - INTERVAL 720 HOUR)
