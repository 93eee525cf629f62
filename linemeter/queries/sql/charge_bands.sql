SELECT CASE WHEN charge > hi THEN 'Above avg' WHEN charge >= lo THEN 'in avg' ELSE 'Under avg' END
           AS total_day_charge,
       count(*) AS count
FROM charges, fixed_band
GROUP BY 1
ORDER BY 1
