WITH arrived AS (
    SELECT *, max(ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS arrival FROM charges
),
counted AS (
    SELECT *, greatest(usage_month, date_trunc('month', arrival - INTERVAL 48 HOUR)::DATE) AS posted
    FROM arrived WHERE customer IS NOT NULL AND isfinite(charge)
    QUALIFY row_number() OVER (
        PARTITION BY msg_key, msg_value, ts ORDER BY arrival, msg_partition, msg_offset) = 1
),
changes AS (
    SELECT *, charge - lag(charge, 1, 0) OVER report AS change, row_number() OVER report AS place,
           lead(posted) OVER report IS DISTINCT FROM posted AS is_last_of_month
    FROM counted
    WINDOW report AS (PARTITION BY customer, ts ORDER BY arrival, msg_partition, msg_offset)
)
SELECT customer, posted AS statement_month,
       count(*) FILTER (posted = usage_month AND place = 1) AS report_count,
       coalesce(sum(charge) FILTER (posted = usage_month AND is_last_of_month), 0) AS current_charge,
       coalesce(sum(change) FILTER (posted > usage_month), 0) AS adjustment
FROM changes GROUP BY 1, 2
