WITH newest AS (
    SELECT fields[3] AS customer, fields[1] AS new_name, try_cast(fields[2] AS INT) AS new_age
    FROM roster WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY fields[3] ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT coalesce(m.customer, newest.customer) AS customer_key,
       coalesce(new_name, m.full_name) AS full_name, coalesce(new_age, m.age) AS age,
       area_code, plan_code, call_quota, joined_on,
       CASE WHEN m.customer IS NULL THEN 'inserted'
            WHEN coalesce(new_name, m.full_name) IS DISTINCT FROM m.full_name
              OR coalesce(new_age, m.age) IS DISTINCT FROM m.age THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM members AS m FULL JOIN newest ON m.customer = newest.customer
