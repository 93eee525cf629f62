SELECT usage_day, count(*) FILTER (NOT is_late) AS on_time_count,
       avg(charge) FILTER (NOT is_late) AS avg_value, count(*) FILTER (is_late) AS late_count
FROM (SELECT *, max(ts) OVER so_far > ts + INTERVAL 24 HOUR AS is_late
      FROM charges
      WINDOW so_far AS (PARTITION BY msg_partition ORDER BY msg_offset))
WHERE isfinite(charge)
GROUP BY usage_day
