SELECT customer, usage_month, arg_min(ts, place) AS alert_ts,
       arg_min(used, place)::BIGINT AS used_calls, min(place) AS report_no
FROM (SELECT *, sum(calls) OVER so_far AS used, count(*) OVER so_far AS place
      FROM customer_calls
      WINDOW so_far AS (PARTITION BY customer, usage_month ORDER BY ts, msg_partition, msg_offset))
WHERE used >= 1000
GROUP BY customer, usage_month
