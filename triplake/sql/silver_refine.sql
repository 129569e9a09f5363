-- layers
SELECT * FROM silver
