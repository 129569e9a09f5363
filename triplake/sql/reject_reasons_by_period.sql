-- layers
SELECT dataset_year, dataset_month, reason, count(*) AS rows
FROM (SELECT dataset_year, dataset_month, unnest(reject_reasons) AS reason FROM rejects)
GROUP BY ALL
