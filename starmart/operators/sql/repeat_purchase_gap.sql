-- Orders of repeat customers with their neighbours and the gap in days.
, d AS (SELECT DISTINCT person, order_id, order_date FROM sales WHERE person IS NOT NULL),
n AS (SELECT *, COUNT(*) OVER (PARTITION BY person) AS total FROM d),
w AS (
  SELECT person, order_id, order_date, total,
         ROW_NUMBER() OVER (PARTITION BY person ORDER BY order_date, order_id) AS order_number,
         LAG(order_date) OVER (PARTITION BY person ORDER BY order_date, order_id) AS previous_order_date,
         LEAD(order_date) OVER (PARTITION BY person ORDER BY order_date, order_id) AS next_order_date
  FROM n WHERE total >= 2)
SELECT person AS customer_unique_id, CAST(order_number AS INTEGER) AS order_number, CAST(total AS INTEGER) AS total_orders,
       order_id, order_date, previous_order_date,
       CAST(datediff('day', previous_order_date, order_date) AS INTEGER) AS days_since_previous, next_order_date
FROM w
