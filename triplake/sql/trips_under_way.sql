-- layers
WITH trips AS (
  SELECT epoch_us(tpep_pickup_datetime) AS s, epoch_us(tpep_dropoff_datetime) AS e FROM silver
), parts AS (
  -- One part per trip and date that it touches.
  SELECT d AS day, greatest(s, d * 86400000000) AS s, least(e, (d + 1) * 86400000000) AS e
  FROM trips, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS days(d)
), counted AS (
  SELECT p.day, p.s, (SELECT count(*) FROM parts q WHERE q.day = p.day AND q.s <= p.s AND q.e > p.s) AS n
  FROM (SELECT DISTINCT day, s FROM parts) p
), peaks AS (
  SELECT day, max(n) AS n, arg_max(s, struct_pack(n := n, earlier := -s)) AS peak_us FROM counted GROUP BY day
)
SELECT CAST(make_timestamp(day * 86400000000) AS DATE) AS under_way_date, n AS peak_trips, make_timestamp(peak_us) AS peak_at,
       (SELECT sum(e - s) FROM parts q WHERE q.day = peaks.day) / 3.6e9 AS trip_hours
FROM peaks
