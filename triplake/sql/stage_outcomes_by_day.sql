SELECT CAST(timezone('UTC', finished_at) AS DATE) AS event_date, stage, status, count(*) AS events
FROM run_log GROUP BY ALL
