SELECT week_start, (sum(count(*)) OVER so_far)::BIGINT AS message_count,
       (sum(count(*) FILTER (churned)) OVER so_far)::BIGINT AS true_count,
       (sum(count(*) FILTER (NOT churned)) OVER so_far)::BIGINT AS false_count
FROM churn
GROUP BY week_start
WINDOW so_far AS (ORDER BY week_start)
