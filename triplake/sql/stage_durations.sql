SELECT stage, status, count(*) AS events,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS avg_seconds,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS max_seconds
FROM run_log WHERE status IN ('SUCCESS', 'ERROR') GROUP BY ALL
