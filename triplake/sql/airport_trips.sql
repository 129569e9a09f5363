-- layers
WITH flagged AS (
  SELECT *, ratecodeid IN (2, 3) OR airport_fee > 0 AS airport FROM silver
)
SELECT dataset_year, dataset_month,
       count(*) AS trips,
       count(*) FILTER (WHERE airport) AS airport_trips,
       count(*) FILTER (WHERE ratecodeid = 2) AS jfk_rate_trips,
       count(*) FILTER (WHERE ratecodeid = 3) AS newark_rate_trips,
       count(*) FILTER (WHERE airport_fee > 0) AS airport_fee_trips,
       sum(total_amount) FILTER (WHERE airport) AS airport_revenue,
       avg(total_amount) FILTER (WHERE airport) AS avg_airport_ticket,
       avg(trip_distance) FILTER (WHERE airport) AS avg_airport_distance_mi,
       round(count(*) FILTER (WHERE airport) / count(*) * 100, 2) AS airport_trips_pct
FROM flagged GROUP BY ALL
