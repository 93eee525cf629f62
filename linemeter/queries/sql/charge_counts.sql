SELECT count(*) FILTER (charge > avg_value * 1.2e0) AS above_count,
       count(*) FILTER (charge < avg_value * 0.8e0) AS below_count,
       count(*) FILTER (charge BETWEEN avg_value * 0.8e0 AND avg_value * 1.2e0) AS within_count
FROM charges, stored_average
