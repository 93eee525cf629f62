SELECT customer,
       count(*) FILTER (source_table = 'calls_topic') AS calls_messages,
       count(*) FILTER (source_table = 'charge_topic') AS charge_messages,
       count(*) FILTER (source_table = 'churn_topic') AS churn_messages,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM messages
WHERE customer IS NOT NULL AND customer NOT IN (SELECT customer FROM members)
GROUP BY customer
