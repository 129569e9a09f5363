-- layers
WITH agg AS (
  SELECT ratecode_desc, count(*) AS trips, sum(total_amount) AS revenue
  FROM silver WHERE dataset_year = 2023 AND dataset_month BETWEEN 1 AND 4 GROUP BY ratecode_desc
)
SELECT ratecode_desc, trips, revenue, round(trips / sum(trips) OVER () * 100, 2) AS trips_pct
FROM agg ORDER BY trips DESC, ratecode_desc
