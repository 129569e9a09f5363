-- layers
SELECT * EXCLUDE (vendor_desc) FROM trip_metrics
