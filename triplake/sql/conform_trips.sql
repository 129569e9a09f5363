-- layers
SELECT * FROM conformed
