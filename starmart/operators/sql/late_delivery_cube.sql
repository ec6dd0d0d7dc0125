-- Late share of delivered orders by customer state and order year with every subtotal.
, d AS (
  SELECT DISTINCT order_id, customer_state, CAST(year_num AS VARCHAR) AS order_year,
         COALESCE(delivered_date_key > estimated_delivery_date_key, false) AS late
  FROM fact WHERE order_status = 'delivered' AND delivered_date_key IS NOT NULL),
cube_rows AS (
  SELECT CASE WHEN GROUPING(customer_state) = 1 THEN 'ALL STATES' ELSE customer_state END AS customer_state,
         CASE WHEN GROUPING(order_year) = 1 THEN 'ALL YEARS' ELSE order_year END AS order_year,
         CAST(GROUPING(customer_state, order_year) AS INTEGER) AS grouping_level,
         CAST(COUNT(*) AS BIGINT) AS delivered_orders, CAST(COUNT(*) FILTER (WHERE late) AS BIGINT) AS late_orders
  FROM d GROUP BY CUBE (customer_state, order_year))
SELECT *, CAST(((2 * late_orders * 10000 + delivered_orders) // (2 * delivered_orders)) / 100.0 AS DECIMAL(20,2)) AS late_pct
FROM cube_rows
