-- layers
SELECT dataset_year, dataset_month, payment_desc, CAST(sum(trips) AS BIGINT) AS trips, sum(revenue) AS revenue
FROM payment_fact GROUP BY ALL
