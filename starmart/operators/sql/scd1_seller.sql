-- The seller dimension after a first load, with its unknown member.
SELECT seller_id, zip AS zip_code_prefix, city, state, CAST(1 AS BIGINT) AS load_batch_id FROM sel
UNION ALL SELECT 'UNKNOWN', NULL, 'Unknown', NULL, NULL
