-- The unknown member of each dimension.
SELECT 'customer' AS dimension_name, CAST(-1 AS BIGINT) AS member_key, 'UNKNOWN' AS natural_id, 'Unknown' AS label
UNION ALL SELECT 'product', -1, 'UNKNOWN', 'unknown'
UNION ALL SELECT 'seller', -1, 'UNKNOWN', 'Unknown'
UNION ALL SELECT 'payment_type', -1, 'unknown', 'Unknown'
