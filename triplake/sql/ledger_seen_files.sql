SELECT file_name, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE status = 'ERROR') AS errors,
       max(timezone('UTC', processed_at)) AS last_processed_at
FROM ingestion_log GROUP BY file_name
