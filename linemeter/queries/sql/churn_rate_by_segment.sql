SELECT ['plan+area+age', 'plan+area', 'plan+age', 'plan', 'area+age', 'area', 'age', 'all']
           [grouping(plan_code, area_code, age_decade) + 1] AS grouped_by,
       plan_code, area_code, age_decade,
       count(*) AS customer_count, count(*) FILTER (churned) AS churned_count,
       avg(churned::INT) AS churn_rate
FROM (SELECT *, CASE WHEN age BETWEEN 0 AND 119 THEN age // 10 * 10 END AS age_decade
      FROM statuses JOIN members USING (customer))
GROUP BY CUBE (plan_code, area_code, age_decade)
HAVING count(*) > 0
