-- layers
SELECT dataset_year, dataset_month,
       count(*) FILTER (WHERE is_valid) AS trips,
       sum(total_amount) FILTER (WHERE is_valid) AS revenue,
       CASE WHEN count(*) FILTER (WHERE is_valid) > 0
            THEN sum(total_amount) FILTER (WHERE is_valid) / count(*) FILTER (WHERE is_valid) END AS avg_ticket,
       CASE WHEN count(*) FILTER (WHERE is_valid) > 0
            THEN count(*) FILTER (WHERE is_valid AND payment_type = 1) / count(*) FILTER (WHERE is_valid) END
         AS card_share,
       count(*) FILTER (WHERE NOT is_valid) / count(*) AS reject_rate
FROM classified GROUP BY ALL
