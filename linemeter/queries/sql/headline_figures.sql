SELECT *
FROM (SELECT count(*) AS csv_rows, count(*) AS table_rows FROM calls),
     (SELECT sum((churned IS TRUE)::INT)::BIGINT AS true_count,
             sum((churned IS FALSE)::INT)::BIGINT AS false_count
      FROM churn),
     (SELECT avg(charge) AS avg_value,
             count(*) FILTER (charge > hi) AS band_above,
             count(*) FILTER (charge BETWEEN lo AND hi) AS band_in,
             count(*) FILTER (charge IS NULL OR charge < lo) AS band_under
      FROM charges, fixed_band),
     (SELECT count(*) FILTER (charge > a * 1.2e0) AS above_count,
             count(*) FILTER (charge < a * 0.8e0) AS below_count,
             count(*) FILTER (charge BETWEEN a * 0.8e0 AND a * 1.2e0) AS within_count
      FROM charges, stored_average AS stored(a))
