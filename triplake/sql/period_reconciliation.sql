-- layers
WITH b AS (SELECT dataset_year, dataset_month, count(*) AS bronze_rows FROM bronze GROUP BY ALL),
s AS (SELECT dataset_year, dataset_month, count(*) AS silver_rows, sum(total_amount) AS silver_revenue
      FROM silver GROUP BY ALL),
r AS (SELECT dataset_year, dataset_month, count(*) AS reject_rows FROM rejects GROUP BY ALL),
d AS (SELECT dataset_year, dataset_month, sum(trips) AS t FROM daily_fact GROUP BY ALL),
p AS (SELECT dataset_year, dataset_month, sum(trips) AS t FROM payment_fact GROUP BY ALL),
h AS (SELECT dataset_year, dataset_month, sum(trips) AS t FROM hourly_fact GROUP BY ALL)
SELECT b.dataset_year, b.dataset_month, b.bronze_rows,
       CAST(COALESCE(s.silver_rows, 0) AS BIGINT) AS silver_rows,
       CAST(COALESCE(r.reject_rows, 0) AS BIGINT) AS reject_rows,
       CAST(COALESCE(d.t, 0) AS BIGINT) AS daily_trips,
       CAST(COALESCE(p.t, 0) AS BIGINT) AS payment_trips,
       CAST(COALESCE(h.t, 0) AS BIGINT) AS hourly_trips,
       s.silver_revenue
FROM b
LEFT JOIN s USING (dataset_year, dataset_month)
LEFT JOIN r USING (dataset_year, dataset_month)
LEFT JOIN d USING (dataset_year, dataset_month)
LEFT JOIN p USING (dataset_year, dataset_month)
LEFT JOIN h USING (dataset_year, dataset_month)
