-- The common table expressions that every other file here builds on.
-- Casting a BLOB to text escapes each unprintable byte as \xNN, so the patterns see plain ASCII.
WITH messages AS NOT MATERIALIZED (
    SELECT source_table, msg_key, msg_value, msg_partition, msg_offset,
           try(decode(msg_key)) AS customer,
           make_timestamp(epoch_us(msg_ts)) AS ts,
           ts::DATE AS usage_day,
           date_trunc('week', ts)::DATE AS week_start,
           date_trunc('month', ts)::DATE AS usage_month,
           msg_value::VARCHAR AS payload,
           regexp_replace(split_part(payload, ';', 1),
                          '^( |\\x[01][0-9A-F])+|( |\\x[01][0-9A-F])+$', '', 'g') AS measure
    FROM (SELECT 'calls_topic' AS source_table, * FROM calls_topic
          UNION ALL SELECT 'charge_topic', * FROM charge_topic
          UNION ALL SELECT 'churn_topic', * FROM churn_topic)
),
calls AS (
    SELECT *,
           CASE WHEN regexp_full_match(measure, '[+-]?[0-9]+(\.[0-9]*)?')
                THEN try_cast(split_part(measure, '.', 1) AS INT) END AS calls,
           try_cast(1000 - calls::BIGINT AS INT) AS remaining
    FROM messages WHERE source_table = 'calls_topic'
),
charges AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                    measure, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')
                THEN try_cast(measure AS DOUBLE) END AS charge
    FROM messages WHERE source_table = 'charge_topic'
),
churn AS (
    SELECT *, CASE payload WHEN 'True' THEN true WHEN 'False' THEN false END AS churned
    FROM messages WHERE source_table = 'churn_topic'
),
checked AS (
    SELECT * EXCLUDE (calls, remaining), calls IS NOT NULL AS is_good FROM calls
    UNION ALL SELECT * EXCLUDE (charge), coalesce(isfinite(charge), false) FROM charges
    UNION ALL SELECT * EXCLUDE (churned), churned IS NOT NULL FROM churn
),
finite_charges AS (SELECT * FROM charges WHERE isfinite(charge)),
customer_calls AS (SELECT * FROM calls WHERE customer IS NOT NULL AND calls IS NOT NULL),
customer_charges AS (SELECT * FROM finite_charges WHERE customer IS NOT NULL),
customer_flags AS (SELECT * FROM churn WHERE customer IS NOT NULL AND churned IS NOT NULL),
statuses AS (
    SELECT customer, churned, ts AS status_ts FROM customer_flags
    QUALIFY row_number() OVER (
        PARTITION BY customer ORDER BY ts DESC, msg_partition DESC, msg_offset DESC) = 1
),
members AS (SELECT DISTINCT customer_key AS customer, * EXCLUDE (customer_key) FROM subscribers),
fixed_band AS (
    SELECT m, m - m * 0.2e0 AS lo, m + m * 0.2e0 AS hi FROM (SELECT 30.515905511811063e0 AS m)
),
roster AS (
    SELECT *,
           CASE WHEN len(fields) <> 3 THEN 'field_count'
                WHEN fields[3] IS NULL THEN 'no_customer'
                WHEN NOT regexp_full_match(fields[2], '[0-9]{1,3}') THEN 'bad_age'
                ELSE 'ok' END AS status
    FROM (SELECT *,
                 [nullif(regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
                  FOR f IN string_split(line_text, ';')] AS fields
          FROM roster_lines
          WHERE line_no <> 1 AND regexp_matches(line_text, '[^\x00-\x20]'))
)
