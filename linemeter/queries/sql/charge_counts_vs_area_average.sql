SELECT area_code, any_value(a) AS avg_value,
       count(*) FILTER (side = 'above') AS above_count,
       count(*) FILTER (side = 'below') AS below_count,
       count(*) FILTER (side = 'within') AS within_count
FROM (SELECT area_code, avg(charge) OVER (PARTITION BY area_code) AS a,
             CASE WHEN charge - a * 1.2e0 > 1e-6 THEN 'above'
                  WHEN a * 0.8e0 - charge > 1e-6 THEN 'below' ELSE 'within' END AS side
      FROM finite_charges LEFT JOIN members USING (customer))
GROUP BY area_code
