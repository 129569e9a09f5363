-- layers
SELECT dataset_year, dataset_month, trip_date, vendor_desc, count(*) AS trips, sum(total_amount) AS revenue,
       avg(total_amount) AS avg_ticket
FROM trip_metrics GROUP BY ALL
