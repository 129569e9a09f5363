-- layers
WITH gaps AS (
  SELECT dataset_year, dataset_month,
         total_amount IS NOT NULL AND NOT isnan(total_amount) AS checked,
         CASE WHEN total_amount IS NOT NULL AND NOT isnan(total_amount)
              THEN total_amount - (0.0 + coalesce(fare_amount, 0.0) + coalesce(extra, 0.0) + coalesce(mta_tax, 0.0)
                                   + coalesce(tip_amount, 0.0) + coalesce(tolls_amount, 0.0)
                                   + coalesce(improvement_surcharge, 0.0) + coalesce(congestion_surcharge, 0.0)
                                   + coalesce(airport_fee, 0.0))
         END AS gap
  FROM silver
), flagged AS (
  SELECT *, abs(gap) > 0.005 AS off FROM gaps
)
SELECT dataset_year, dataset_month,
       count(*) AS trips,
       count(*) FILTER (WHERE checked) AS checked_trips,
       count(*) FILTER (WHERE off) AS mismatched_trips,
       CASE WHEN count(*) FILTER (WHERE checked) > 0
            THEN count(*) FILTER (WHERE off) / count(*) FILTER (WHERE checked) END AS mismatch_share,
       sum(gap) FILTER (WHERE off) AS mismatch_amount,
       max(abs(gap)) FILTER (WHERE off) AS max_abs_mismatch
FROM flagged GROUP BY ALL
