-- layers
WITH ledger AS (
  SELECT file_path, status, file_size, timezone('UTC', file_mod_time) AS file_mod_time,
         timezone('UTC', processed_at) AS processed_at
  FROM ingestion_log
), latest AS (
  SELECT file_path,
         arg_max(struct_pack(status := status, file_size := file_size, file_mod_time := file_mod_time),
                 struct_pack(p := processed_at, s := status = 'SUCCESS', t := file_mod_time, z := file_size))
           AS v,
         max(processed_at) AS last_at
  FROM ledger GROUP BY file_path
)
SELECT m.file_path, m.file_name, m.file_size, m.file_mod_time, m.file_year, m.file_month,
       CASE WHEN l.last_at IS NULL THEN 'new'
            WHEN l.v.status <> 'SUCCESS' THEN 'failed'
            ELSE 'changed' END AS reason
FROM manifest m LEFT JOIN latest l USING (file_path)
WHERE l.last_at IS NULL OR l.v.status <> 'SUCCESS'
   OR l.v.file_size IS DISTINCT FROM m.file_size OR l.v.file_mod_time IS DISTINCT FROM m.file_mod_time
