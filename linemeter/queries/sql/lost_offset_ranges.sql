SELECT source_table, msg_partition,
       lag(msg_offset) OVER (PARTITION BY source_table, msg_partition ORDER BY msg_offset) + 1
           AS first_lost,
       msg_offset - 1 AS last_lost, msg_offset - first_lost AS lost_count
FROM messages
QUALIFY lost_count > 0
