-- layers
WITH vals AS (
  SELECT dataset_year AS y, dataset_month AS m, 'vendorid' AS column_name, false AS amount, CAST(vendorid AS VARCHAR) AS code, CAST(NULL AS DOUBLE) AS x FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'passenger_count', false, CAST(passenger_count AS VARCHAR), NULL FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'ratecodeid', false, CAST(ratecodeid AS VARCHAR), NULL FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'store_and_fwd_flag', false, CAST(store_and_fwd_flag AS VARCHAR), NULL FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'pulocationid', false, CAST(pulocationid AS VARCHAR), NULL FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'dolocationid', false, CAST(dolocationid AS VARCHAR), NULL FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'payment_type', false, CAST(payment_type AS VARCHAR), NULL FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'trip_distance', true, NULL, trip_distance + 0.0 FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'fare_amount', true, NULL, fare_amount + 0.0 FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'extra', true, NULL, extra + 0.0 FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'mta_tax', true, NULL, mta_tax + 0.0 FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'tip_amount', true, NULL, tip_amount + 0.0 FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'tolls_amount', true, NULL, tolls_amount + 0.0 FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'improvement_surcharge', true, NULL, improvement_surcharge + 0.0 FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'total_amount', true, NULL, total_amount + 0.0 FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'congestion_surcharge', true, NULL, congestion_surcharge + 0.0 FROM bronze
  UNION ALL SELECT dataset_year, dataset_month, 'airport_fee', true, NULL, airport_fee + 0.0 FROM bronze
), counted AS (
  SELECT dataset_year AS y, dataset_month AS m, count(*) AS n FROM bronze GROUP BY ALL
), sizes AS (
  SELECT *, lag(struct_pack(y := y, m := m, n := n)) OVER (ORDER BY y, m) AS before FROM counted
), pairs AS (
  SELECT * FROM sizes WHERE before IS NOT NULL
), sides AS (
  SELECT p.y, p.m, v.column_name, v.amount, v.code, v.x, 1.0 / p.n AS share FROM pairs p JOIN vals v ON v.y = p.y AND v.m = p.m
  UNION ALL
  SELECT p.y, p.m, v.column_name, v.amount, v.code, v.x, -1.0 / p.before.n FROM pairs p JOIN vals v ON v.y = p.before.y AND v.m = p.before.m
), gaps AS (
  SELECT y, m, column_name, amount, code, x, sum(CAST(share AS DOUBLE)) AS gap FROM sides GROUP BY ALL
), running AS (
  SELECT *, sum(gap) OVER (PARTITION BY y, m, column_name ORDER BY x NULLS FIRST) AS up_to FROM gaps WHERE amount
), drifts AS (
  SELECT y, m, column_name, max(abs(up_to)) AS drift FROM running GROUP BY ALL
  UNION ALL SELECT y, m, column_name, sum(abs(gap)) / 2 FROM gaps WHERE NOT amount GROUP BY ALL
)
SELECT d.y AS dataset_year, d.m AS dataset_month, column_name, p.before.y AS previous_year, p.before.m AS previous_month,
       p.n AS rows, p.before.n AS previous_rows, drift
FROM drifts d JOIN pairs p ON p.y = d.y AND p.m = d.m
