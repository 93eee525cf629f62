SELECT a.msg_partition AS calls_partition, a.msg_offset AS calls_offset,
       b.msg_partition AS charge_partition, b.msg_offset AS charge_offset,
       customer, ts AS msg_ts, calls AS total_day_calls, charge AS total_day_charge,
       charge / nullif(calls, 0) AS charge_per_call
FROM customer_calls AS a JOIN customer_charges AS b USING (customer, ts)
