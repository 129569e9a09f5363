-- layers
SELECT file_path, file_name,
       CASE WHEN file_month IS NULL THEN 'no_period' ELSE 'bad_month' END AS problem
FROM manifest WHERE file_month IS NULL OR file_month NOT BETWEEN 1 AND 12
