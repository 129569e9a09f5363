-- layers
WITH misfiled AS (
  SELECT * FROM rejects r WHERE reject_reasons = ['outside_period']
     AND EXISTS (SELECT 1 FROM bronze b WHERE b.dataset_year = r.pickup_year AND b.dataset_month = r.pickup_month)
), held AS (
  SELECT * EXCLUDE (is_pickup_outside_dataset, vendor_desc, ratecode_desc, payment_desc) FROM silver
), moved AS (
  SELECT * EXCLUDE (is_pickup_outside_dataset, reject_reasons, dataset_year, dataset_month),
         dataset_year AS filed_year, dataset_month AS filed_month FROM misfiled
), kept AS (
  SELECT m.* FROM moved m WHERE NOT EXISTS (
    SELECT 1 FROM held h WHERE h.dataset_year = m.pickup_year AND h.dataset_month = m.pickup_month
      AND h.tpep_pickup_datetime = m.tpep_pickup_datetime AND h.tpep_dropoff_datetime = m.tpep_dropoff_datetime
      AND h.vendorid IS NOT DISTINCT FROM m.vendorid AND h.passenger_count = m.passenger_count AND h.trip_distance = m.trip_distance
      AND h.ratecodeid = m.ratecodeid AND h.store_and_fwd_flag = m.store_and_fwd_flag
      AND h.pulocationid IS NOT DISTINCT FROM m.pulocationid AND h.dolocationid IS NOT DISTINCT FROM m.dolocationid
      AND h.payment_type IS NOT DISTINCT FROM m.payment_type AND h.fare_amount IS NOT DISTINCT FROM m.fare_amount
      AND h.extra IS NOT DISTINCT FROM m.extra AND h.mta_tax IS NOT DISTINCT FROM m.mta_tax
      AND h.tip_amount IS NOT DISTINCT FROM m.tip_amount AND h.tolls_amount IS NOT DISTINCT FROM m.tolls_amount
      AND h.improvement_surcharge IS NOT DISTINCT FROM m.improvement_surcharge
      AND h.total_amount IS NOT DISTINCT FROM m.total_amount
      AND h.congestion_surcharge IS NOT DISTINCT FROM m.congestion_surcharge AND h.airport_fee IS NOT DISTINCT FROM m.airport_fee)
)
SELECT * EXCLUDE (pickup_year, pickup_month, filed_year, filed_month), pickup_year AS dataset_year, pickup_month AS dataset_month,
       pickup_year, pickup_month, 0 AS is_pickup_outside_dataset,
       CASE vendorid WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'Curb Mobility'
                     WHEN 6 THEN 'Myle Technologies' WHEN 7 THEN 'Helix' ELSE 'Other/Unknown' END AS vendor_desc,
       CASE ratecodeid WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
                       WHEN 4 THEN 'Nassau/Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
                       WHEN 99 THEN 'Null/Unknown' ELSE 'Other/Unknown' END AS ratecode_desc,
       CASE payment_type WHEN 0 THEN 'Flex Fare' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
                         WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
                         WHEN 6 THEN 'Voided trip' ELSE 'Other/Unknown' END AS payment_desc,
       filed_year, filed_month
FROM kept
