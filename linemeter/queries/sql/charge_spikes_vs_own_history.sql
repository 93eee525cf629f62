SELECT msg_partition, msg_offset, customer, charge AS total_day_charge,
       count(*) OVER history AS history_count, avg(charge) OVER history AS history_avg
FROM customer_charges
WINDOW history AS (PARTITION BY customer ORDER BY epoch_us(ts)
                   RANGE BETWEEN 720 * 3600000000 PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 3 AND charge - history_avg * 1.2e0 > 1e-6
