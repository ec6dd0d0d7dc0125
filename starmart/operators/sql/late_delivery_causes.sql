-- Delivered and late orders of each seller, the late ones split by cause.
, dated AS (
  SELECT NULLIF(order_id, '') AS order_id, order_status,
         TRY_CAST(try_strptime(order_delivered_customer_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) AS delivered,
         TRY_CAST(try_strptime(order_estimated_delivery_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) AS estimated,
         TRY_CAST(try_strptime(order_delivered_carrier_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) AS handed_over
  FROM purchases),
pairs AS (
  SELECT i.seller_id, d.order_id, any_value(d.delivered > d.estimated) AS late, any_value(handed_over) AS handed_over,
         min(TRY_CAST(try_strptime(i.shipping_limit_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE)) AS due
  FROM order_lines i JOIN dated d ON i.order_id = d.order_id
  WHERE NULLIF(i.seller_id, '') IS NOT NULL AND d.order_status = 'delivered' AND d.delivered IS NOT NULL
  GROUP BY i.seller_id, d.order_id)
SELECT seller_id, COUNT(*) AS delivered_orders, COUNT(*) FILTER (late) AS late_orders,
       COUNT(*) FILTER (late AND handed_over > due) AS late_handover,
       COUNT(*) FILTER (late AND handed_over <= due) AS late_transit,
       COUNT(*) FILTER (late AND (handed_over IS NULL OR due IS NULL)) AS late_unknown,
       CAST(ROUND(CAST(100 * COUNT(*) FILTER (late) AS DECIMAL(20,6)) / COUNT(*), 2) AS DECIMAL(5,2)) AS late_pct
FROM pairs GROUP BY seller_id
