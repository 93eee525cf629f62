SELECT msg_partition, msg_offset, avg_value, band, charge AS total_day_charge
FROM charges, stored_average, (VALUES ('above'), ('below'), ('within')) AS bands(band)
WHERE CASE band WHEN 'above' THEN charge > avg_value * 1.2e0
                WHEN 'below' THEN charge < avg_value * 0.8e0
                ELSE charge BETWEEN avg_value * 0.8e0 AND avg_value * 1.2e0 END
