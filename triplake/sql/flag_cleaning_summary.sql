-- layers
SELECT store_and_fwd_flag AS raw_flag,
       CASE WHEN store_and_fwd_flag IS NULL OR trim(store_and_fwd_flag) = '' THEN 'N'
            WHEN upper(store_and_fwd_flag) IN ('Y', 'N') THEN upper(store_and_fwd_flag)
            ELSE 'N' END AS clean_flag,
       count(*) AS rows
FROM bronze GROUP BY store_and_fwd_flag
