-- Centres that have settled stay where they are, so all 25 iterations can simply be run.
WITH RECURSIVE fit(done, c1, c2, c3) AS (
    SELECT 0, m * 0.6e0, m, m * 1.4e0 FROM fixed_band
    UNION ALL
    SELECT done + 1, coalesce(b1[(len(b1) + 1) // 2], c1), coalesce(b2[(len(b2) + 1) // 2], c2),
           coalesce(b3[(len(b3) + 1) // 2], c3)
    FROM (SELECT done, c1, c2, c3,
                 [x FOR x IN sorted IF x <= (c1 + c2) / 2] AS b1,
                 [x FOR x IN sorted IF x > (c1 + c2) / 2 AND x <= (c2 + c3) / 2] AS b2,
                 [x FOR x IN sorted IF x > (c2 + c3) / 2] AS b3
          FROM fit, (SELECT list(charge ORDER BY charge) AS sorted FROM finite_charges))
    WHERE done < 25
)
SELECT band_no::INT AS band_no, [c1, c2, c3][band_no] AS centre, count(charge) AS charge_count,
       min(charge) AS min_charge, max(charge) AS max_charge
FROM (SELECT * FROM fit, range(1, 4) AS bands(band_no) WHERE done = 25)
LEFT JOIN finite_charges
       ON band_no = CASE WHEN charge <= (c1 + c2) / 2 THEN 1
                         WHEN charge <= (c2 + c3) / 2 THEN 2 ELSE 3 END
GROUP BY 1, 2
