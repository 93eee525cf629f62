SELECT week_start, a AS baseline,
       count(*) FILTER (charge > a * 1.2e0) AS above_count,
       count(*) FILTER (charge < a * 0.8e0) AS below_count,
       count(*) FILTER (charge BETWEEN a * 0.8e0 AND a * 1.2e0) AS within_count
FROM finite_charges
JOIN (SELECT week_start,
             coalesce((SELECT avg(charge) FROM finite_charges AS earlier
                       WHERE earlier.week_start < weeks.week_start),
                      (SELECT avg(avg_value) FROM stored_average)) AS a
      FROM (SELECT DISTINCT week_start FROM finite_charges) AS weeks) USING (week_start)
GROUP BY week_start, a
