SELECT source_table, usage_day, count(*) AS message_count,
       count(*) - count(msg_key) AS keyless_count, count(DISTINCT msg_key) AS customer_count,
       count(*) FILTER (NOT is_good) AS unreadable_count,
       count(*) - count(DISTINCT (msg_key, msg_value, ts)) AS resent_count
FROM checked
GROUP BY source_table, usage_day
