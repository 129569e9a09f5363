-- layers
SELECT CAST(isodow(trip_date) AS INTEGER) AS day_of_week, trip_hour, count(*) AS trips,
       sum(total_amount) AS revenue, avg(total_amount) AS avg_ticket, avg(speed_mph) AS avg_speed_mph
FROM trip_metrics GROUP BY ALL
