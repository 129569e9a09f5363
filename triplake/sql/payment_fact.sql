-- layers
SELECT * FROM payment_fact
