-- layers
SELECT dataset_year, dataset_month, count(*) AS rows FROM silver GROUP BY ALL ORDER BY ALL
