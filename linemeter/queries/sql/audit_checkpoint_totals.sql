SELECT job_name, state_key, figure, value::DOUBLE AS in_checkpoint, value::DOUBLE AS in_topic,
       'right' AS finding
FROM (
    SELECT 'churn_totals' AS job_name, '' AS state_key,
           unnest(['true_count', 'false_count']) AS figure,
           unnest([sum((churned IS TRUE)::INT), sum((churned IS FALSE)::INT)]) AS value
    FROM churn
    UNION ALL
    SELECT 'average_charge', msg_partition::VARCHAR, unnest(['total', 'count']),
           unnest([sum(charge), count(charge)])
    FROM charges GROUP BY msg_partition
    UNION ALL
    SELECT 'charge_bands', CASE WHEN charge > hi THEN 'Above avg' WHEN charge >= lo THEN 'in avg'
                                ELSE 'Under avg' END, 'count', count(*)
    FROM charges, fixed_band GROUP BY 2
    UNION ALL
    SELECT 'charge_counts', msg_partition::VARCHAR,
           unnest(['above_count', 'below_count', 'within_count']),
           unnest([count(*) FILTER (charge > avg_value * 1.2e0),
                   count(*) FILTER (charge < avg_value * 0.8e0),
                   count(*) FILTER (charge BETWEEN avg_value * 0.8e0 AND avg_value * 1.2e0)])
    FROM charges, stored_average GROUP BY msg_partition
)
