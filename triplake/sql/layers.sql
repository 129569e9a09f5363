-- Shared common table expressions: the lake's layers written in plain SQL
-- over the input tables, for checking the Spark jobs with another engine.
manifest AS (
  SELECT file_path, file_name, file_size,
         timezone('UTC', file_mod_time) AS file_mod_time,
         CASE WHEN regexp_matches(file_name, '(\d{4})-(\d{2})\.parquet$')
              THEN CAST(regexp_extract(file_name, '(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) END AS file_year,
         CASE WHEN regexp_matches(file_name, '(\d{4})-(\d{2})\.parquet$')
              THEN CAST(regexp_extract(file_name, '(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER) END AS file_month
  FROM raw_listing
  WHERE starts_with(file_path, '/lake/landing/yellow/drop_')
    AND file_path = '/lake/landing/yellow/' || split_part(substr(file_path, 22), '/', 1) || '/' || file_name
    AND ends_with(file_name, '.parquet')
),
valid_files AS (
  SELECT * FROM manifest WHERE file_month BETWEEN 1 AND 12
),
raw_trips AS (
  SELECT TRY_CAST(vendorid AS INTEGER) AS vendorid,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
         TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
         TRY_CAST(trip_distance AS DOUBLE) AS trip_distance,
         TRY_CAST(ratecodeid AS INTEGER) AS ratecodeid,
         CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
         TRY_CAST(pulocationid AS INTEGER) AS pulocationid,
         TRY_CAST(dolocationid AS INTEGER) AS dolocationid,
         TRY_CAST(payment_type AS INTEGER) AS payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, airport_fee, source_file
  FROM yellow_trips
  UNION ALL
  SELECT TRY_CAST(vendorid AS INTEGER),
         timezone('UTC', tpep_pickup_datetime),
         timezone('UTC', tpep_dropoff_datetime),
         TRY_CAST(passenger_count AS INTEGER),
         TRY_CAST(trip_distance AS DOUBLE),
         TRY_CAST(ratecodeid AS INTEGER),
         CAST(store_and_fwd_flag AS VARCHAR),
         TRY_CAST(pulocationid AS INTEGER),
         TRY_CAST(dolocationid AS INTEGER),
         TRY_CAST(payment_type AS INTEGER),
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, CAST(NULL AS DOUBLE), source_file
  FROM yellow_trips_legacy
),
conformed AS (
  SELECT * FROM raw_trips WHERE source_file IN (SELECT file_path FROM valid_files)
),
bronze_src AS (
  SELECT * EXCLUDE (source_file),
         TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) AS dataset_year,
         TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER) AS dataset_month,
         CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
         source_file
  FROM conformed
),
bronze AS (
  SELECT * EXCLUDE (source_file) FROM bronze_src
),
defaulted AS (
  SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
         COALESCE(passenger_count, 1) AS passenger_count,
         trip_distance,
         COALESCE(ratecodeid, 99) AS ratecodeid,
         CASE WHEN store_and_fwd_flag IS NULL OR trim(store_and_fwd_flag) = '' THEN 'N'
              WHEN upper(store_and_fwd_flag) IN ('Y', 'N') THEN upper(store_and_fwd_flag)
              ELSE 'N' END AS store_and_fwd_flag,
         pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
         dataset_year, dataset_month, pickup_year, pickup_month,
         CAST((pickup_year <> dataset_year) OR (pickup_month <> dataset_month) AS INTEGER)
           AS is_pickup_outside_dataset
  FROM bronze
),
classified AS (
  SELECT *,
         list_filter([
           CASE WHEN tpep_pickup_datetime >= tpep_dropoff_datetime THEN 'time_order' END,
           CASE WHEN trip_distance < 0 THEN 'negative_distance' END,
           CASE WHEN trip_distance = 0 AND NOT (tpep_pickup_datetime = tpep_dropoff_datetime
                                                AND pulocationid = dolocationid) THEN 'zero_distance' END,
           CASE WHEN is_pickup_outside_dataset = 1 THEN 'outside_period' END,
           CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR trip_distance IS NULL
                THEN 'missing_value' END
         ], lambda x: x IS NOT NULL) AS reject_reasons,
         COALESCE(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
                  AND trip_distance IS NOT NULL AND tpep_pickup_datetime < tpep_dropoff_datetime
                  AND trip_distance > 0 AND is_pickup_outside_dataset = 0, false) AS is_valid
  FROM defaulted
),
silver AS (
  SELECT * EXCLUDE (reject_reasons, is_valid),
         CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'Curb Mobility'
                       WHEN 6 THEN 'Myle Technologies' WHEN 7 THEN 'Helix' ELSE 'Other/Unknown' END AS vendor_desc,
         CASE ratecodeid WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
                         WHEN 4 THEN 'Nassau/Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
                         WHEN 99 THEN 'Null/Unknown' ELSE 'Other/Unknown' END AS ratecode_desc,
         CASE payment_type WHEN 0 THEN 'Flex Fare' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
                           WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
                           WHEN 6 THEN 'Voided trip' ELSE 'Other/Unknown' END AS payment_desc
  FROM classified
  WHERE is_valid
),
rejects AS (
  SELECT * EXCLUDE (is_valid) FROM classified WHERE len(reject_reasons) > 0
),
metrics_base AS (
  SELECT *,
         CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS trip_hour,
         (epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000) / 6e1
           AS duration_min
  FROM silver
),
trip_metrics AS (
  SELECT dataset_year, dataset_month, payment_type, payment_desc, pulocationid, dolocationid, trip_distance,
         total_amount, trip_date, trip_hour, duration_min,
         CASE WHEN duration_min > 0 THEN duration_min / 6e1 END AS duration_hours,
         CASE WHEN duration_min > 0 THEN trip_distance / (duration_min / 6e1) END AS speed_mph,
         CASE WHEN trip_distance > 0 THEN total_amount / trip_distance END AS revenue_per_mile,
         CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END AS tip_ratio,
         vendor_desc
  FROM metrics_base
),
daily_fact AS (
  SELECT dataset_year, dataset_month, trip_date, count(*) AS trips, sum(total_amount) AS revenue,
         avg(total_amount) AS avg_ticket, avg(trip_distance) AS avg_distance_mi,
         avg(duration_min) AS avg_duration_min, avg(speed_mph) AS avg_speed_mph, avg(tip_ratio) AS avg_tip_ratio
  FROM trip_metrics GROUP BY ALL
),
payment_fact AS (
  SELECT dataset_year, dataset_month, payment_type, payment_desc, count(*) AS trips,
         sum(total_amount) AS revenue, avg(total_amount) AS avg_ticket, avg(tip_ratio) AS avg_tip_ratio,
         avg(revenue_per_mile) AS avg_revenue_per_mile
  FROM trip_metrics GROUP BY ALL
),
hourly_fact AS (
  SELECT dataset_year, dataset_month, trip_date, trip_hour, count(*) AS trips, sum(total_amount) AS revenue,
         avg(total_amount) AS avg_ticket, avg(trip_distance) AS avg_distance_mi,
         avg(duration_min) AS avg_duration_min, avg(speed_mph) AS avg_speed_mph
  FROM trip_metrics GROUP BY ALL
)
