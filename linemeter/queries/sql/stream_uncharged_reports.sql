SELECT customer, ts AS msg_ts,
       max(calls) FILTER (arrival <= ts + INTERVAL 24 HOUR) AS total_day_calls,
       min(arrival) FILTER (isfinite(charge)) AS charged_at
FROM (SELECT *, max(ts) OVER (PARTITION BY source_table, msg_partition ORDER BY msg_offset) arrival
      FROM (FROM calls UNION ALL BY NAME FROM charges))
WHERE customer IS NOT NULL
GROUP BY customer, ts
HAVING total_day_calls IS NOT NULL AND (charged_at IS NULL OR charged_at > ts + INTERVAL 24 HOUR)
