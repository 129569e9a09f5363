-- layers
SELECT dataset_year, dataset_month, count(*) AS lost_rows
FROM rejects WHERE reject_reasons = ['missing_value']
GROUP BY ALL
