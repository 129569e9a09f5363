-- layers
SELECT dataset_year, dataset_month, pickup_year, pickup_month, count(*) AS rows
FROM bronze GROUP BY ALL ORDER BY ALL NULLS FIRST
