SELECT usage_month, n AS charge_count,
       sorted[(25 * n + 99) // 100] AS p25, sorted[(50 * n + 99) // 100] AS p50,
       sorted[(75 * n + 99) // 100] AS p75, sorted[(95 * n + 99) // 100] AS p95,
       sorted[(99 * n + 99) // 100] AS p99
FROM (SELECT usage_month, count(*) AS n, list(charge ORDER BY charge) AS sorted
      FROM finite_charges GROUP BY usage_month)
