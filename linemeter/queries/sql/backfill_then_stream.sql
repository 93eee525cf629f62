SELECT usage_day, count(*) FILTER (cut IS NULL OR msg_offset < cut) AS history_count,
       count(*) FILTER (msg_offset >= cut) AS live_count, avg(charge) AS avg_value
FROM finite_charges
LEFT JOIN (SELECT msg_partition, min(msg_offset) AS cut FROM charges
           WHERE ts >= TIMESTAMP '2024-03-01' GROUP BY msg_partition) USING (msg_partition)
GROUP BY usage_day
