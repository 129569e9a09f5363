-- layers
SELECT code_column, code, label, count(*) AS rows FROM (
  SELECT 'vendorid' AS code_column, vendorid AS code, vendor_desc AS label FROM silver
  UNION ALL SELECT 'ratecodeid', ratecodeid, ratecode_desc FROM silver
  UNION ALL SELECT 'payment_type', payment_type, payment_desc FROM silver
) GROUP BY ALL
