-- base: scd2_customer
-- The customer dimension after the delta load, with the unknown member.
SELECT customer_unique_id, version, zip_code_prefix, city, state, is_current FROM base
UNION ALL SELECT 'UNKNOWN', 1, NULL, 'Unknown', NULL, 'Y'
