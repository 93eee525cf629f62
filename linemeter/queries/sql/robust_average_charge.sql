WITH RECURSIVE trimmed(done, kept) AS (
    SELECT 0, coalesce(list(charge), []) FROM finite_charges
    UNION ALL
    SELECT done + 1, still_kept
    FROM (SELECT done, kept, [x FOR x IN kept IF abs(x - a) <= 3 * deviation] AS still_kept
          FROM (SELECT *, list_avg(kept) AS a, list_stddev_pop(kept) AS deviation FROM trimmed))
    WHERE done < 30 AND len(still_kept) < len(kept) AND list_min(kept) < list_max(kept)
)
SELECT done AS rounds, len(kept) AS kept_count,
       (SELECT count(*) FROM finite_charges) - len(kept) AS dropped_count,
       list_avg(kept) AS avg_value, list_stddev_pop(kept) AS std_dev
FROM trimmed
ORDER BY done DESC
LIMIT 1
