-- The three highest-revenue categories per customer state, ties kept.
, g AS (
  SELECT customer_state, category, CAST(SUM(price) AS DECIMAL(20,2)) AS revenue,
         CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
  FROM sales GROUP BY customer_state, category),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY customer_state ORDER BY revenue DESC) AS INTEGER) AS category_rank FROM g)
SELECT customer_state, category_rank, category, revenue, order_count FROM r WHERE category_rank <= 3
