-- Each line with its order's fields and which dimension keys are unknown.
SELECT l.order_id, l.item_txt AS order_item_id, o.order_status, o.ts AS order_purchase_timestamp,
       cust.person IS NULL AS customer_unknown, pr.product_id IS NULL AS product_unknown,
       se.seller_id IS NULL AS seller_unknown, pt.code IS NULL AS payment_unknown
FROM l LEFT JOIN o ON l.order_id = o.order_id
LEFT JOIN (SELECT * FROM c WHERE person IS NOT NULL) cust ON o.customer_id = cust.customer_id
LEFT JOIN prod pr ON l.product_id = pr.product_id
LEFT JOIN sel se ON l.seller_id = se.seller_id
LEFT JOIN primary_pay pp ON l.order_id = pp.order_id
LEFT JOIN ptypes pt ON pp.ptype = pt.code
