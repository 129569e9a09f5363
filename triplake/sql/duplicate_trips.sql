-- layers
SELECT dataset_year, dataset_month, count(*) AS duplicate_groups, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM (
  SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
         store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
         dataset_year, dataset_month, pickup_year, pickup_month, count(*) AS n
  FROM bronze GROUP BY ALL HAVING count(*) > 1
)
GROUP BY dataset_year, dataset_month
