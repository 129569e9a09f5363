-- layers
SELECT * FROM hourly_fact
