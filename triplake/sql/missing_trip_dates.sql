-- layers
WITH months AS (SELECT DISTINCT dataset_year, dataset_month FROM bronze),
cal AS (
  SELECT dataset_year, dataset_month, CAST(d AS DATE) AS trip_date
  FROM months,
       generate_series(make_date(dataset_year, dataset_month, 1),
                       last_day(make_date(dataset_year, dataset_month, 1)), INTERVAL 1 DAY) AS g(d)
)
SELECT c.dataset_year, c.dataset_month, c.trip_date FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM trip_metrics m WHERE m.dataset_year = c.dataset_year
                  AND m.dataset_month = c.dataset_month AND m.trip_date = c.trip_date)
