-- layers
WITH agg AS (
  SELECT pulocationid, count(*) AS trips, sum(total_amount) AS revenue
  FROM silver WHERE dataset_year = 2023 AND dataset_month BETWEEN 1 AND 4 GROUP BY pulocationid
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY trips DESC, pulocationid ASC NULLS LAST) AS INTEGER) AS rank,
         pulocationid, trips, revenue, round(trips / sum(trips) OVER () * 100, 2) AS trips_pct
  FROM agg
)
SELECT * FROM ranked WHERE rank <= 10 ORDER BY rank
