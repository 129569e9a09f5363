SELECT file_path, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE status = 'ERROR') AS errors,
       max(timezone('UTC', processed_at)) AS latest_processed_at,
       arg_max(status, struct_pack(p := processed_at, s := status = 'SUCCESS', t := status)) AS latest_status,
       file_path IN (SELECT file_path FROM raw_listing) AS listed
FROM ingestion_log GROUP BY file_path
