-- layers
SELECT * FROM daily_fact
