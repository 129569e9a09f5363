-- layers
SELECT trip_hour, CAST(sum(trips) AS BIGINT) AS trips, sum(revenue) AS revenue,
       round(avg(avg_ticket), 2) AS mean_avg_ticket
FROM hourly_fact WHERE dataset_year = 2023 AND dataset_month BETWEEN 1 AND 4
GROUP BY trip_hour
ORDER BY trips ASC, revenue DESC, trip_hour
