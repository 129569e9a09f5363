-- layers
WITH agg AS (
  SELECT payment_desc, CAST(sum(trips) AS BIGINT) AS trips, sum(revenue) AS revenue
  FROM payment_fact WHERE dataset_year = 2023 AND dataset_month BETWEEN 1 AND 4
  GROUP BY payment_desc
), tot AS (SELECT sum(trips) AS t_trips, sum(revenue) AS t_revenue FROM agg)
SELECT payment_desc, trips, revenue,
       round(CASE WHEN t_trips <> 0 THEN trips / t_trips END * 100, 2) AS trips_pct,
       round(CASE WHEN t_revenue <> 0 THEN revenue / t_revenue END * 100, 2) AS revenue_pct
FROM agg CROSS JOIN tot
ORDER BY revenue DESC, payment_desc
