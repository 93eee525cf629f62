SELECT customer, ts AS msg_ts, calls AS total_day_calls, remaining AS remaining_calls
FROM (SELECT DISTINCT msg_key, msg_value, ts, customer, calls, remaining FROM calls)
