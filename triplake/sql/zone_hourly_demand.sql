-- layers
SELECT pulocationid, trip_hour, count(*) AS trips, count(DISTINCT trip_date) AS days,
       count(*) / count(DISTINCT trip_date) AS trips_per_day
FROM trip_metrics GROUP BY ALL
