SELECT sum((churned IS TRUE)::INT)::BIGINT AS true_count,
       sum((churned IS FALSE)::INT)::BIGINT AS false_count
FROM churn
