-- layers
SELECT dataset_year, dataset_month, count(*) AS rows FROM rejects GROUP BY ALL ORDER BY ALL
