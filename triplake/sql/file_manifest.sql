-- layers
SELECT * FROM manifest
