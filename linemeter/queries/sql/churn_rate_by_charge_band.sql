SELECT CASE WHEN a IS NULL THEN 'no charge' WHEN a > hi THEN 'Above avg'
            WHEN a < lo THEN 'Under avg' ELSE 'in avg' END AS charge_band,
       count(*) AS customer_count, count(*) FILTER (churned) AS churned_count,
       avg(churned::INT) AS churn_rate
FROM statuses
LEFT JOIN (SELECT customer, avg(charge) AS a FROM customer_charges GROUP BY customer)
     USING (customer),
     fixed_band
GROUP BY 1
