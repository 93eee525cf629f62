SELECT usage_month, count(*) AS charge_count,
       100 * avg((charge > a * 1.2e0)::INT) AS above_pct,
       100 * avg((charge < a * 0.8e0)::INT) AS below_pct,
       100 * avg((charge BETWEEN a * 0.8e0 AND a * 1.2e0)::INT) AS within_pct
FROM finite_charges, (SELECT avg(avg_value) AS a FROM stored_average)
GROUP BY ROLLUP (usage_month)
