-- layers
WITH by_count AS (
  SELECT dataset_year, dataset_month, passenger_count,
         count(*) AS trips, sum(total_amount) AS revenue, avg(total_amount) AS avg_ticket
  FROM silver GROUP BY ALL
)
SELECT *, round(trips / sum(trips) OVER (PARTITION BY dataset_year, dataset_month) * 100, 2) AS trips_pct
FROM by_count
