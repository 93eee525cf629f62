SELECT pct::INT AS tolerance_pct, a AS avg_value,
       (SELECT count(*) FROM finite_charges WHERE charge > hi) AS above_count,
       (SELECT count(*) FROM finite_charges WHERE charge < lo) AS below_count,
       (SELECT count(*) FROM finite_charges WHERE charge BETWEEN lo AND hi) AS within_count
FROM (SELECT pct, a, a * (100 - pct) / 100 AS lo, a * (100 + pct) / 100 AS hi
      FROM range(5, 51, 5) AS tolerances(pct), (SELECT avg(charge) AS a FROM finite_charges))
