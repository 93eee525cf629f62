SELECT msg_partition, min(msg_offset) AS first_offset, count(*) FILTER (unbroken) AS accepted_count,
       CASE WHEN NOT bool_and(unbroken) THEN first_offset + accepted_count END AS missing_offset,
       count(*) FILTER (NOT unbroken) AS refused_count
FROM (SELECT *, msg_offset - min(msg_offset) OVER so_far + 1 = count(*) OVER so_far AS unbroken
      FROM charges
      WINDOW so_far AS (PARTITION BY msg_partition ORDER BY msg_offset))
GROUP BY msg_partition
