SELECT ((place - 1) * 200 // total)::INT AS x_cell, (floor(remaining / 10) * 10)::BIGINT AS y_start,
       count(*) AS point_count
FROM (SELECT remaining, row_number() OVER (ORDER BY msg_partition, msg_offset) AS place,
             count(*) OVER () AS total
      FROM calls)
WHERE remaining IS NOT NULL
GROUP BY 1, 2
