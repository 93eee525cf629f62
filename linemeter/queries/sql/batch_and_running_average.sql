SELECT week_start, count(*) AS message_count, avg(charge) AS batch_avg,
       (SELECT avg(charge) FROM charges AS so_far WHERE so_far.week_start <= charges.week_start)
           AS running_avg
FROM charges
GROUP BY week_start
