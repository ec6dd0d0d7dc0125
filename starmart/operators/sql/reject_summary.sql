-- Rejected lines of the first load by reason.
SELECT 'load_fact_sales' AS step_name, reason AS error_code, CAST(COUNT(*) AS BIGINT) AS rejects,
       CAST(COUNT(DISTINCT COALESCE(order_id, '') || '|' || COALESCE(item_txt, '')) AS BIGINT) AS distinct_keys
FROM classified WHERE reason IS NOT NULL GROUP BY reason
