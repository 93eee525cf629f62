SELECT customer, ts AS last_seen, lead(ts) OVER (PARTITION BY msg_key ORDER BY ts) AS back_at
FROM calls
WHERE msg_key IS NOT NULL
QUALIFY (back_at IS NULL OR back_at > ts + INTERVAL 14 DAY)
    AND epoch_us(ts + INTERVAL 15 DAY) // 1000 < (SELECT epoch_us(max(ts)) // 1000 FROM calls)
