-- layers
WITH ledger AS (
  SELECT file_path, status, file_size, timezone('UTC', file_mod_time) AS file_mod_time,
         timezone('UTC', processed_at) AS processed_at
  FROM ingestion_log
), latest AS (
  SELECT file_path,
         arg_max(struct_pack(status := status, file_size := file_size, file_mod_time := file_mod_time),
                 struct_pack(p := processed_at, s := status = 'SUCCESS', t := file_mod_time, z := file_size))
           AS v
  FROM ledger GROUP BY file_path
), pending AS (
  SELECT m.* FROM manifest m LEFT JOIN latest l USING (file_path)
  WHERE l.v IS NULL OR l.v.status <> 'SUCCESS'
     OR l.v.file_size IS DISTINCT FROM m.file_size OR l.v.file_mod_time IS DISTINCT FROM m.file_mod_time
), affected AS (
  SELECT DISTINCT file_year AS dataset_year, file_month AS dataset_month FROM pending
  WHERE file_month BETWEEN 1 AND 12
)
SELECT a.dataset_year, a.dataset_month,
       (SELECT count(*) FROM bronze b WHERE b.dataset_year = a.dataset_year
          AND b.dataset_month = a.dataset_month) AS bronze_rows,
       (SELECT count(*) FROM silver s WHERE s.dataset_year = a.dataset_year
          AND s.dataset_month = a.dataset_month) AS silver_rows,
       (SELECT count(*) FROM rejects r WHERE r.dataset_year = a.dataset_year
          AND r.dataset_month = a.dataset_month) AS reject_rows
FROM affected a
