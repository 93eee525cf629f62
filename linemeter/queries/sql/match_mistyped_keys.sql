-- Each byte of the subscribers' keys becomes an ASCII character, so that any key can be measured.
WITH senders AS (
    SELECT msg_key, count(*) AS message_count
    FROM (SELECT msg_key FROM messages UNION ALL SELECT msg_key FROM partner_calls_topic
          UNION ALL SELECT msg_key FROM partner_charge_topic)
    WHERE msg_key IS NOT NULL AND msg_key NOT IN (SELECT encode(customer) FROM members)
    GROUP BY msg_key
),
spelled AS (
    SELECT *, array_to_string([chr(coalesce(list_position(alphabet, byte), 127))
                               FOR byte IN regexp_extract_all(hex(msg_key), '..')], '') AS spelling
    FROM (FROM senders UNION ALL BY NAME SELECT customer, encode(customer) AS msg_key FROM members),
         (SELECT list(DISTINCT byte ORDER BY byte) AS alphabet
          FROM members, unnest(regexp_extract_all(hex(customer), '..')) AS bytes(byte))
),
nearest AS (
    SELECT sent.msg_key, known.customer, levenshtein(sent.spelling, known.spelling) AS distance
    FROM (FROM spelled WHERE customer IS NULL) AS sent,
         (FROM spelled WHERE customer IS NOT NULL) AS known
    WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY sent.msg_key)
)
SELECT hex(msg_key) AS key_hex, message_count, min(distance)::INT AS edit_distance,
       count(customer) AS candidate_count,
       CASE WHEN count(customer) = 1 THEN min(customer) END AS proposed_customer
FROM senders LEFT JOIN nearest USING (msg_key)
GROUP BY 1, 2
