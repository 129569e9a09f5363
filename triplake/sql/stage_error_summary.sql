SELECT stage, message, count(*) AS errors, min(timezone('UTC', finished_at)) AS first_at,
       max(timezone('UTC', finished_at)) AS last_at
FROM run_log WHERE status = 'ERROR' GROUP BY ALL
