SELECT avg(charge) AS avg_value FROM charges
