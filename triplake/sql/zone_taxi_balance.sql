-- layers
WITH stops AS (
  SELECT dolocationid AS zone_id, tpep_dropoff_datetime AS stop, 1 AS arrived, 0 AS departed FROM silver
  UNION ALL SELECT pulocationid, tpep_pickup_datetime, 0, 1 FROM silver
), hours AS (
  SELECT zone_id, CAST(stop AS DATE) AS balance_date, CAST(hour(stop) AS INTEGER) AS balance_hour,
         CAST(sum(arrived) AS BIGINT) AS arrivals, CAST(sum(departed) AS BIGINT) AS departures
  FROM stops GROUP BY ALL
)
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY zone_id, balance_date ORDER BY balance_hour) AS BIGINT) AS day_balance
FROM hours
