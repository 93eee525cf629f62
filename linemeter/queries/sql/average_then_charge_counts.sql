SELECT any_value(a) AS avg_value,
       count(*) FILTER (charge > a * 1.2e0) AS above_count,
       count(*) FILTER (charge < a * 0.8e0) AS below_count,
       count(*) FILTER (charge BETWEEN a * 0.8e0 AND a * 1.2e0) AS within_count
FROM charges, (SELECT avg(charge) AS a FROM charges)
