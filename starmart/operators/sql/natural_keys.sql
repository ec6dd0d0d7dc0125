-- Seller, product and customer ids known after a full load.
SELECT DISTINCT 'SELLER' AS key_type, seller_id AS key_value FROM sel
UNION ALL SELECT DISTINCT 'PRODUCT', product_id FROM prod
UNION ALL SELECT DISTINCT 'CUSTOMER', person FROM earliest
