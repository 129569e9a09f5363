-- layers
SELECT pulocationid, dolocationid, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_distance_mi, avg(duration_min) AS avg_duration_min
FROM trip_metrics GROUP BY ALL
