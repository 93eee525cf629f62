SELECT msg_partition, msg_offset, customer, len(fields)::INT AS field_count,
       charge AS total_day_charge,
       CASE WHEN NOT contains(switch, chr(65533)) THEN switch END AS switch_code,
       CASE WHEN regexp_full_match(ticket, '[+-]?[0-9]+(\.[0-9]*)?')
            THEN try_cast(split_part(ticket, '.', 1) AS INT) END AS ticket_no
FROM (SELECT *, string_split(payload, ';') AS fields, try(decode(fields[2]::BLOB)) AS switch,
             regexp_replace(fields[3],
                            '^( |\\x[01][0-9A-F])+|( |\\x[01][0-9A-F])+$', '', 'g') AS ticket
      FROM charges)
