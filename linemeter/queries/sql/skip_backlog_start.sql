SELECT msg_partition, msg_offset, calls AS total_day_calls, remaining AS remaining_calls
FROM calls
JOIN (SELECT msg_partition, min(msg_offset) AS cut FROM calls
      WHERE ts >= TIMESTAMP '2024-03-01' GROUP BY msg_partition) USING (msg_partition)
WHERE msg_offset >= cut
