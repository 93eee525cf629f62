WITH banded AS (
    SELECT customer, usage_month,
           CASE WHEN a > hi THEN 'Above avg' WHEN a < lo THEN 'Under avg' ELSE 'in avg' END AS band
    FROM (SELECT customer, usage_month, avg(charge) AS a FROM customer_charges GROUP BY ALL),
         fixed_band
)
SELECT this.usage_month, this.band AS from_band, coalesce(later.band, 'none') AS to_band,
       count(*) AS customer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY this.usage_month, this.band) AS share
FROM banded AS this
LEFT JOIN banded AS later
       ON later.customer = this.customer AND later.usage_month = this.usage_month + INTERVAL 1 MONTH
WHERE this.usage_month < (SELECT max(usage_month) FROM banded)
GROUP BY 1, 2, 3
