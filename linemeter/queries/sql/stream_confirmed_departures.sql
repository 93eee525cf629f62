SELECT f.customer, f.usage_day AS flagged_on, min(u.usage_day) AS used_on,
       CASE WHEN used_on IS NOT NULL THEN 'contradicted'
            WHEN f.usage_day + 8 < f.watermark THEN 'confirmed'
            ELSE 'open' END AS verdict
FROM (SELECT DISTINCT msg_key, customer, usage_day,
             (SELECT date_trunc('millisecond', min(latest)) - INTERVAL 10 DAY
              FROM (SELECT max(ts) AS latest FROM messages
                    WHERE msg_key IS NOT NULL AND source_table <> 'charge_topic'
                    GROUP BY source_table)
              HAVING count(*) = 2) AS watermark
      FROM churn WHERE churned AND msg_key IS NOT NULL) f
LEFT JOIN (SELECT DISTINCT msg_key, usage_day FROM calls WHERE calls > 0) u
    ON u.msg_key = f.msg_key AND u.usage_day - f.usage_day BETWEEN 1 AND 7
    AND u.usage_day + 1 <= f.watermark
GROUP BY f.msg_key, f.customer, f.usage_day, f.watermark
