SELECT today AS usage_day,
       count(charge) FILTER (c.usage_day = today) AS charge_count,
       avg(charge) FILTER (c.usage_day = today) AS daily_avg,
       avg(charge) AS moving_avg
FROM (SELECT unnest(generate_series(min(usage_day), max(usage_day), INTERVAL 1 DAY))::DATE AS today
      FROM finite_charges)
LEFT JOIN finite_charges AS c ON c.usage_day BETWEEN today - 6 AND today
GROUP BY today
