-- layers
SELECT CAST(sum(trips) AS BIGINT) AS trips, sum(revenue) AS revenue
FROM payment_fact WHERE dataset_year = 2023 AND dataset_month BETWEEN 1 AND 4
