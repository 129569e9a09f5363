-- layers
SELECT file_name, file_path, file_mod_time, file_size, file_year, file_month
FROM manifest WHERE file_name NOT IN (SELECT file_name FROM ingestion_log)
