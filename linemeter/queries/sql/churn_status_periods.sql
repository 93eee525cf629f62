WITH marked AS (
    SELECT *, churned IS DISTINCT FROM lag(churned) OVER in_order AS is_change
    FROM customer_flags
    WINDOW in_order AS (PARTITION BY customer ORDER BY ts, msg_partition, msg_offset)
),
numbered AS (
    SELECT *, (sum(is_change::INT) OVER in_order)::INT AS period_no
    FROM marked
    WINDOW in_order AS (PARTITION BY customer ORDER BY ts, msg_partition, msg_offset)
)
SELECT customer, period_no, churned, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY customer ORDER BY period_no) AS valid_to,
       count(*) AS message_count
FROM numbered
GROUP BY customer, period_no, churned
