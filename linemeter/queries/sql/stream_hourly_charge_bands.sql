SELECT date_trunc('hour', ts) AS hour_start, avg(charge) AS avg_value,
       count(*) FILTER (charge > hi) AS band_above,
       count(*) FILTER (charge BETWEEN lo AND hi) AS band_in,
       count(*) FILTER (charge < lo) AS band_under
FROM finite_charges, fixed_band
GROUP BY 1
