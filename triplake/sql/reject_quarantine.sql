-- layers
SELECT * FROM rejects
