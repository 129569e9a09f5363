-- layers
SELECT dataset_year, dataset_month,
       count(*) FILTER (WHERE total_amount < 0) AS refund_trips,
       sum(total_amount) FILTER (WHERE total_amount < 0) AS refund_amount,
       count(*) FILTER (WHERE total_amount < 0) / count(*) AS refund_share
FROM silver GROUP BY ALL
