SELECT file_path,
       arg_max(file_name, struct_pack(p := processed_at, t := file_mod_time, z := file_size)) AS file_name,
       max(timezone('UTC', processed_at)) AS last_success_at
FROM ingestion_log
WHERE status = 'SUCCESS' AND file_path NOT IN (SELECT file_path FROM raw_listing)
GROUP BY file_path
