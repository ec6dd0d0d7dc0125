, paid AS (
  SELECT NULLIF(p.order_id, '') AS order_id, NULLIF(payment_sequential, '') AS seq_txt, NULLIF(payment_type, '') AS ptype,
         NULLIF(payment_installments, '') AS inst_txt, NULLIF(payment_value, '') AS val_txt, o.ts, c.person,
         ROUND(TRY_CAST(regexp_replace(seq_txt, '(\.\d{1})\d+$', '\1') AS DECIMAL(38,10)), 0) AS seq_n,
         ROUND(TRY_CAST(regexp_replace(inst_txt, '(\.\d{1})\d+$', '\1') AS DECIMAL(38,10)), 0) AS inst_n,
         ROUND(TRY_CAST(regexp_replace(val_txt, '(\.\d{3})\d+$', '\1') AS DECIMAL(38,10)), 2) AS val_n,
         CASE WHEN regexp_full_match(o.ts, '\d{4}(-\d\d?){2}( \d\d?(:\d\d?){2})?') THEN try_strptime(o.ts, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS day
  FROM payments p LEFT JOIN o ON NULLIF(p.order_id, '') = o.order_id LEFT JOIN c ON o.customer_id = c.customer_id)
-- One kept payment per order and sequence number, among those that can be typed and have an order day.
SELECT order_id, CAST(seq_n AS INTEGER) AS payment_sequential,
       CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INTEGER) AS order_date_key,
       COALESCE(person, 'UNKNOWN') AS customer_unique_id, COALESCE(ptype, 'unknown') AS payment_type,
       CAST(inst_n AS INTEGER) AS payment_installments, CAST(val_n AS DECIMAL(10,2)) AS payment_value
FROM paid
WHERE length(order_id) <= 32 AND abs(seq_n) < 1000 AND val_n >= 0 AND val_n < 100000000
  AND (inst_txt IS NULL OR abs(inst_n) < 1000) AND day BETWEEN DATE '2016-01-01' AND TIMESTAMP '2019-12-31 23:59:59'
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id, seq_n ORDER BY ptype NULLS FIRST, inst_n NULLS FIRST, val_n) = 1
