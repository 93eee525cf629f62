SELECT usage_day - back::INT AS window_start, count(*) FILTER (churned) AS true_count,
       count(*) FILTER (NOT churned) AS false_count, avg(churned::INT) AS true_share
FROM churn, range(7) AS days(back)
WHERE churned IS NOT NULL
GROUP BY 1
