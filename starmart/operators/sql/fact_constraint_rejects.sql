-- Converted lines refused by the fact's required, amount or calendar rules.
SELECT COALESCE(order_id, '') || '|' || COALESCE(item_txt, '') AS source_key, order_id, order_item_id,
       reason AS error_code
FROM classified WHERE reason IN ('NOT_NULL', 'CHECK', 'FOREIGN_KEY')
