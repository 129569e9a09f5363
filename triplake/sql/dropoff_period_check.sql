-- layers
SELECT dataset_year, dataset_month,
       count(*) AS trips,
       count(*) FILTER (WHERE year(tpep_dropoff_datetime) <> dataset_year
                           OR month(tpep_dropoff_datetime) <> dataset_month) AS dropoff_outside_period,
       count(*) FILTER (WHERE (epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000)
                              / 6e1 > 1440) AS over_day_trips,
       count(*) FILTER (WHERE year(tpep_dropoff_datetime) <> dataset_year
                           OR month(tpep_dropoff_datetime) <> dataset_month) / count(*) AS dropoff_outside_share
FROM silver GROUP BY ALL
