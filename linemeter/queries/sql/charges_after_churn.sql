SELECT c.msg_partition, c.msg_offset, c.customer, charge AS total_day_charge,
       c.ts AS charge_ts, f.ts AS flag_ts
FROM customer_charges AS c
ASOF JOIN (SELECT customer, ts, arg_max(churned, (msg_partition, msg_offset)) AS churned
           FROM customer_flags GROUP BY customer, ts) AS f
       ON c.customer = f.customer AND c.ts >= f.ts
WHERE f.churned
