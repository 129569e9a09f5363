-- layers
SELECT trip_date, trips, revenue, avg_ticket,
       avg(trips) OVER (ORDER BY trip_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trips_ma7,
       avg(revenue) OVER (ORDER BY trip_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_ma7
FROM daily_fact
WHERE dataset_year = 2023 AND dataset_month BETWEEN 1 AND 4
ORDER BY trip_date
