-- layers
SELECT dataset_year, dataset_month, vendorid,
       CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'Curb Mobility'
                     WHEN 6 THEN 'Myle Technologies' WHEN 7 THEN 'Helix' ELSE 'Other/Unknown' END AS vendor_desc,
       count(*) AS rows,
       count(*) FILTER (WHERE is_valid) AS valid_rows,
       count(*) FILTER (WHERE NOT is_valid) AS reject_rows,
       count(*) FILTER (WHERE NOT is_valid) / count(*) AS reject_rate,
       count(*) FILTER (WHERE list_contains(reject_reasons, 'time_order')) AS time_order_rows,
       count(*) FILTER (WHERE list_contains(reject_reasons, 'negative_distance')
                           OR list_contains(reject_reasons, 'zero_distance')) AS distance_rows,
       count(*) FILTER (WHERE list_contains(reject_reasons, 'missing_value')) AS missing_value_rows,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS held_rows
FROM classified GROUP BY ALL
