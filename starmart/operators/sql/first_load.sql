-- The warehouse after one full load of the raw extracts, derived by natural keys.
-- DuckDB SQL over the extract tables; a WITH chain that the report queries continue.
WITH
o AS (
  SELECT NULLIF(order_id, '') AS order_id, NULLIF(customer_id, '') AS customer_id,
         NULLIF(order_status, '') AS order_status, NULLIF(order_purchase_timestamp, '') AS ts,
         NULLIF(order_delivered_customer_date, '') AS dd, NULLIF(order_estimated_delivery_date, '') AS ed
  FROM purchases),
c AS (
  SELECT NULLIF(customer_id, '') AS customer_id, NULLIF(customer_unique_id, '') AS person,
         NULLIF(customer_zip_code_prefix, '') AS zip, NULLIF(customer_city, '') AS city,
         NULLIF(customer_state, '') AS state
  FROM shoppers),
earliest AS (
  SELECT person, CASE WHEN zip IS NULL THEN NULL ELSE lpad(zip, 5, '0') END AS zip_code_prefix, city, state
  FROM (SELECT c.*, ROW_NUMBER() OVER (PARTITION BY c.person
                                       ORDER BY o.ts IS NULL, o.ts, c.customer_id) AS rn
        FROM c LEFT JOIN o ON c.customer_id = o.customer_id
        WHERE c.person IS NOT NULL) t
  WHERE rn = 1),
pay AS (
  SELECT NULLIF(order_id, '') AS order_id, NULLIF(payment_sequential, '') AS seq,
         NULLIF(payment_type, '') AS ptype, NULLIF(payment_value, '') AS val
  FROM payments),
primary_pay AS (
  SELECT order_id, ptype FROM (
    SELECT order_id, ptype, ROW_NUMBER() OVER (
      PARTITION BY order_id
      ORDER BY TRY_CAST(val AS DECIMAL(38,10)) DESC NULLS LAST, TRY_CAST(seq AS DECIMAL(38,10)) ASC NULLS LAST,
               ptype ASC NULLS LAST) AS rn
    FROM pay) t
  WHERE rn = 1),
ptypes AS (
  SELECT DISTINCT ptype AS code,
    CASE ptype WHEN 'credit_card' THEN 'Credit card' WHEN 'debit_card' THEN 'Debit card'
               WHEN 'boleto' THEN 'Boleto (bank slip)' WHEN 'voucher' THEN 'Voucher'
               WHEN 'not_defined' THEN 'Not defined'
               ELSE (SELECT string_agg(upper(left(w, 1)) || lower(substr(w, 2)), ' ')
                     FROM (SELECT unnest(string_split(replace(ptype, '_', ' '), ' ')) AS w)) END AS label
  FROM pay WHERE ptype IS NOT NULL),
prod AS (
  SELECT NULLIF(p.product_id, '') AS product_id,
         COALESCE(NULLIF(t.product_category_name_english, ''), NULLIF(p.product_category_name, ''), 'unknown') AS category_en
  FROM products p LEFT JOIN category_translation t
    ON NULLIF(p.product_category_name, '') = NULLIF(t.product_category_name, '')),
sel AS (
  SELECT NULLIF(seller_id, '') AS seller_id,
         CASE WHEN NULLIF(seller_zip_code_prefix, '') IS NULL THEN NULL ELSE lpad(seller_zip_code_prefix, 5, '0') END AS zip,
         NULLIF(seller_city, '') AS city, NULLIF(seller_state, '') AS state
  FROM sellers),
l AS (
  SELECT NULLIF(order_id, '') AS order_id, NULLIF(order_item_id, '') AS item_txt, NULLIF(product_id, '') AS product_id,
         NULLIF(seller_id, '') AS seller_id, NULLIF(price, '') AS price_txt, NULLIF(freight_value, '') AS freight_txt
  FROM order_lines),
parsed AS (
  SELECT l.*, o.order_status, o.ts, o.dd, o.ed, o.customer_id,
         ROUND(TRY_CAST(regexp_replace(l.item_txt, '(\.\d{1})\d+$', '\1') AS DECIMAL(38,10)), 0) AS item_n,
         ROUND(TRY_CAST(regexp_replace(l.price_txt, '(\.\d{3})\d+$', '\1') AS DECIMAL(38,10)), 2) AS price_n,
         ROUND(TRY_CAST(regexp_replace(l.freight_txt, '(\.\d{3})\d+$', '\1') AS DECIMAL(38,10)), 2) AS freight_n,
         CASE WHEN regexp_full_match(o.ts, '\d{4}(-\d\d?){2}( \d\d?(:\d\d?){2})?') THEN try_strptime(o.ts, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS ts_d,
         CASE WHEN regexp_full_match(o.dd, '\d{4}(-\d\d?){2}( \d\d?(:\d\d?){2})?') THEN try_strptime(o.dd, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS dd_d,
         CASE WHEN regexp_full_match(o.ed, '\d{4}(-\d\d?){2}( \d\d?(:\d\d?){2})?') THEN try_strptime(o.ed, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS ed_d
  FROM l LEFT JOIN o ON l.order_id = o.order_id),
typed AS (
  SELECT *,
    NOT ((item_txt IS NOT NULL AND (item_n IS NULL OR abs(item_n) >= 1000))
      OR (price_txt IS NOT NULL AND (price_n IS NULL OR abs(price_n) >= 100000000))
      OR (freight_txt IS NOT NULL AND (freight_n IS NULL OR abs(freight_n) >= 100000000))
      OR (ts IS NOT NULL AND ts_d IS NULL) OR (dd IS NOT NULL AND dd_d IS NULL) OR (ed IS NOT NULL AND ed_d IS NULL)
      OR COALESCE(length(order_id) > 32, false) OR COALESCE(length(order_status) > 20, false)) AS converted,
    TRY_CAST(item_n AS INTEGER) AS order_item_id,
    TRY_CAST(price_n AS DECIMAL(10,2)) AS price,
    TRY_CAST(freight_n AS DECIMAL(10,2)) AS freight_value,
    CAST(year(ts_d) * 10000 + month(ts_d) * 100 + day(ts_d) AS INTEGER) AS order_date_key,
    CAST(year(dd_d) * 10000 + month(dd_d) * 100 + day(dd_d) AS INTEGER) AS delivered_date_key,
    CAST(year(ed_d) * 10000 + month(ed_d) * 100 + day(ed_d) AS INTEGER) AS estimated_delivery_date_key
  FROM parsed),
classified AS (
  SELECT *,
    CASE
      WHEN NOT converted THEN 'CONVERSION'
      WHEN order_id IS NULL OR order_item_id IS NULL OR order_date_key IS NULL OR order_status IS NULL
           OR price IS NULL OR freight_value IS NULL THEN 'NOT_NULL'
      WHEN price < 0 OR freight_value < 0 THEN 'CHECK'
      WHEN (order_date_key IS NOT NULL AND order_date_key NOT BETWEEN 20160101 AND 20191231)
        OR (delivered_date_key IS NOT NULL AND delivered_date_key NOT BETWEEN 20160101 AND 20191231)
        OR (estimated_delivery_date_key IS NOT NULL AND estimated_delivery_date_key NOT BETWEEN 20160101 AND 20191231)
        THEN 'FOREIGN_KEY'
    END AS reason
  FROM typed),
valid AS (
  SELECT *,
    COUNT(*) OVER (PARTITION BY order_id, order_item_id) AS valid_lines,
    ROW_NUMBER() OVER (PARTITION BY order_id, order_item_id
                       ORDER BY product_id NULLS FIRST, seller_id NULLS FIRST, price NULLS FIRST,
                                freight_value NULLS FIRST, delivered_date_key NULLS FIRST,
                                estimated_delivery_date_key NULLS FIRST) AS kept_rank
  FROM classified WHERE reason IS NULL),
fact AS (
  SELECT v.order_id, v.order_item_id, v.order_date_key, v.delivered_date_key, v.estimated_delivery_date_key,
         v.order_status, v.price, v.freight_value, v.valid_lines,
         cust.person AS person, CASE WHEN cust.person IS NULL THEN NULL ELSE e.state END AS customer_state,
         COALESCE(pr.category_en, 'unknown') AS category,
         COALESCE(se.seller_id, 'UNKNOWN') AS seller_id, CASE WHEN se.seller_id IS NULL THEN 'Unknown' ELSE se.city END AS seller_city,
         se.state AS seller_state,
         COALESCE(pt.code, 'unknown') AS payment_code, COALESCE(pt.label, 'Unknown') AS payment_desc,
         CAST(v.order_date_key // 10000 AS INTEGER) AS year_num,
         make_date(CAST(v.order_date_key // 10000 AS INTEGER), CAST(v.order_date_key // 100 % 100 AS INTEGER), 1) AS month_start,
         make_date(CAST(v.order_date_key // 10000 AS INTEGER), CAST(v.order_date_key // 100 % 100 AS INTEGER),
                   CAST(v.order_date_key % 100 AS INTEGER)) AS order_date
  FROM valid v
  LEFT JOIN c cust ON v.customer_id = cust.customer_id
  LEFT JOIN earliest e ON cust.person = e.person
  LEFT JOIN prod pr ON v.product_id = pr.product_id
  LEFT JOIN sel se ON v.seller_id = se.seller_id
  LEFT JOIN primary_pay pp ON v.order_id = pp.order_id
  LEFT JOIN ptypes pt ON pp.ptype = pt.code
  WHERE v.kept_rank = 1),
sales AS (SELECT * FROM fact WHERE order_status NOT IN ('canceled', 'unavailable'))
