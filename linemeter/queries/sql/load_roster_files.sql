SELECT file_id, line_no, status,
       CASE WHEN status = 'ok' THEN fields[1] END AS full_name,
       CASE WHEN status = 'ok' THEN fields[2]::INT END AS age,
       CASE WHEN status = 'ok' THEN fields[3] END AS customer
FROM roster
