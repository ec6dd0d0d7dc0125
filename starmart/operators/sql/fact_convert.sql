-- Each line typed; lines whose values cannot be typed are CONVERSION rejects.
SELECT order_id, item_txt AS order_item_id_text, converted, CASE WHEN NOT converted THEN 'CONVERSION' END AS reason,
       CASE WHEN converted THEN order_item_id END AS order_item_id, CASE WHEN converted THEN price END AS price,
       CASE WHEN converted THEN freight_value END AS freight_value,
       CASE WHEN converted THEN order_date_key END AS order_date_key,
       CASE WHEN converted THEN delivered_date_key END AS delivered_date_key,
       CASE WHEN converted THEN estimated_delivery_date_key END AS estimated_delivery_date_key
FROM typed
