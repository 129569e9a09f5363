-- layers
WITH flagged AS (
  SELECT b.*,
         CAST((pickup_year <> dataset_year) OR (pickup_month <> dataset_month) AS INTEGER) AS outside
  FROM bronze_src b
), scored AS (
  SELECT source_file, dataset_year, dataset_month,
         COALESCE(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
                  AND trip_distance IS NOT NULL AND tpep_pickup_datetime < tpep_dropoff_datetime
                  AND trip_distance > 0 AND outside = 0, false) AS valid,
         COALESCE(outside = 1, false) AS late,
         (tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR trip_distance IS NULL) AS incomplete
  FROM flagged
), distinct_rows AS (
  SELECT source_file, count(*) AS d FROM (
    SELECT DISTINCT source_file, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
           COALESCE(passenger_count, 1), trip_distance, COALESCE(ratecodeid, 99),
           COALESCE(upper(store_and_fwd_flag) = 'Y', false), pulocationid, dolocationid, payment_type, fare_amount,
           extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           airport_fee
    FROM bronze_src
  ) GROUP BY source_file
)
SELECT s.source_file, s.dataset_year, s.dataset_month, count(*) AS raw_rows,
       count(*) FILTER (WHERE valid) AS silver_rows,
       count(*) FILTER (WHERE NOT valid) AS reject_rows,
       count(*) FILTER (WHERE late) AS outside_period_rows,
       count(*) FILTER (WHERE incomplete) AS missing_value_rows,
       count(*) - any_value(d.d) AS extra_repeats
FROM scored s JOIN distinct_rows d USING (source_file)
GROUP BY s.source_file, s.dataset_year, s.dataset_month
