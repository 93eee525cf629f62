SELECT bucket_start, message_count,
       CASE WHEN bucket_start IS NOT NULL
            THEN sum(message_count) OVER (ORDER BY bucket_start NULLS LAST)
                 / (SELECT count(remaining) FROM calls) END AS cumulative_share
FROM (SELECT (floor(remaining / 25) * 25)::BIGINT AS bucket_start, count(*) AS message_count
      FROM calls GROUP BY 1)
