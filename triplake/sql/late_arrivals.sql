-- layers
SELECT dataset_year, dataset_month,
       CAST((dataset_year * 12 + dataset_month) - (pickup_year * 12 + pickup_month) AS INTEGER) AS lag_months,
       count(*) AS trips
FROM bronze
WHERE tpep_pickup_datetime IS NOT NULL
  AND (pickup_year <> dataset_year OR pickup_month <> dataset_month)
GROUP BY ALL
