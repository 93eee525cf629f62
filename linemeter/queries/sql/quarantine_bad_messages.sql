SELECT source_table, msg_partition, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'null_value' WHEN raw = '' THEN 'empty'
            WHEN try(decode(raw::BLOB)) IS NULL THEN 'bad_encoding' ELSE 'malformed' END AS reason,
       octet_length(msg_value)::INT AS value_bytes
FROM (SELECT *, if(source_table = 'churn_topic', payload, split_part(payload, ';', 1)) AS raw
      FROM checked WHERE NOT is_good)
