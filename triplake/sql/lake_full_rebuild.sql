-- layers
SELECT 'bronze' AS table_name, dataset_year, dataset_month, count(*) AS rows FROM bronze GROUP BY ALL
UNION ALL SELECT 'silver', dataset_year, dataset_month, count(*) FROM silver GROUP BY ALL
UNION ALL SELECT 'rejects', dataset_year, dataset_month, count(*) FROM rejects GROUP BY ALL
UNION ALL SELECT 'daily_fact', dataset_year, dataset_month, count(*) FROM daily_fact GROUP BY ALL
UNION ALL SELECT 'payment_fact', dataset_year, dataset_month, count(*) FROM payment_fact GROUP BY ALL
UNION ALL SELECT 'hourly_fact', dataset_year, dataset_month, count(*) FROM hourly_fact GROUP BY ALL
