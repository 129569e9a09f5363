SELECT stage,
       max(timezone('UTC', finished_at)) AS finished_at,
       arg_max(status, struct_pack(f := finished_at,
         r := CASE status WHEN 'START' THEN 0 WHEN 'SKIPPED' THEN 1 WHEN 'SUCCESS' THEN 2 WHEN 'ERROR' THEN 3
              ELSE -1 END, m := message)) AS status,
       arg_max(message, struct_pack(f := finished_at,
         r := CASE status WHEN 'START' THEN 0 WHEN 'SKIPPED' THEN 1 WHEN 'SUCCESS' THEN 2 WHEN 'ERROR' THEN 3
              ELSE -1 END, m := message)) AS message
FROM run_log GROUP BY stage
