-- layers
WITH loaded AS (
  SELECT file_path,
         arg_max(struct_pack(s := file_size, t := timezone('UTC', file_mod_time)),
                 struct_pack(p := processed_at, t := file_mod_time, z := file_size)) AS v
  FROM ingestion_log WHERE status = 'SUCCESS' GROUP BY file_path
)
SELECT m.file_path, m.file_size AS listed_size, m.file_mod_time AS listed_mod_time,
       l.v.s AS loaded_size, l.v.t AS loaded_mod_time
FROM manifest m JOIN loaded l USING (file_path)
WHERE l.v.s IS DISTINCT FROM m.file_size OR l.v.t IS DISTINCT FROM m.file_mod_time
