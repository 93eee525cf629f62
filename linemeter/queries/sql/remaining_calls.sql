SELECT calls AS total_day_calls, remaining AS remaining_calls FROM calls
