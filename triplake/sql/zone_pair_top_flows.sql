-- layers
WITH pairs AS (
  SELECT dataset_year, dataset_month, pulocationid, dolocationid,
         count(*) AS trips, sum(total_amount) AS revenue
  FROM silver GROUP BY ALL
), ranked AS (
  SELECT dataset_year, dataset_month,
         CAST(row_number() OVER (PARTITION BY dataset_year, dataset_month
                                 ORDER BY trips DESC, pulocationid ASC NULLS LAST, dolocationid ASC NULLS LAST)
              AS INTEGER) AS rank,
         pulocationid, dolocationid, trips, revenue,
         round(trips / sum(trips) OVER (PARTITION BY dataset_year, dataset_month) * 100, 2) AS trips_pct
  FROM pairs
)
SELECT * FROM ranked WHERE rank <= 10
