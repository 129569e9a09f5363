-- layers
WITH trips AS (
  SELECT DISTINCT * FROM silver WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
), gaps AS (
  SELECT pulocationid, dolocationid, row_number() OVER zones AS place,
         CASE WHEN epoch_us(tpep_pickup_datetime) - lag(epoch_us(tpep_pickup_datetime)) OVER zones <= 300000000 THEN 0 ELSE 1 END AS starts
  FROM trips WINDOW zones AS (PARTITION BY pulocationid, dolocationid ORDER BY tpep_pickup_datetime)
), chains AS (
  SELECT pulocationid, dolocationid, sum(starts) OVER (PARTITION BY pulocationid, dolocationid ORDER BY place) AS chain FROM gaps
), sizes AS (
  SELECT pulocationid, dolocationid, chain, count(*) AS n FROM chains GROUP BY ALL
)
SELECT pulocationid, dolocationid, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs, sum(n // 2) / sum(n) AS saved_share
FROM sizes GROUP BY ALL
