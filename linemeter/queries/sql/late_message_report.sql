SELECT source_table, msg_partition, count(*) AS message_count,
       count(*) FILTER (lateness > 0) AS late_count,
       count(*) FILTER (lateness > 3600000000) AS over_hour_count,
       count(*) FILTER (lateness > 86400000000) AS over_day_count,
       max(lateness) AS max_lateness_us
FROM (SELECT *, max(epoch_us(ts)) OVER so_far - epoch_us(ts) AS lateness
      FROM messages
      WINDOW so_far AS (PARTITION BY source_table, msg_partition ORDER BY msg_offset))
GROUP BY source_table, msg_partition
