-- layers
SELECT * FROM bronze
