SELECT customer, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS report_count,
       sum(calls)::BIGINT AS total_calls
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY customer ORDER BY ts) AS spell
      FROM (SELECT *, ts > lag(ts) OVER (PARTITION BY customer ORDER BY ts) + INTERVAL 168 HOUR
                       AS is_start
            FROM customer_calls))
GROUP BY customer, spell
