-- Revenue and distinct orders by customer state and category, with state subtotals and a total.
SELECT CASE WHEN GROUPING(customer_state) = 1 THEN 'ALL STATES' ELSE customer_state END AS customer_state,
       CASE WHEN GROUPING(category) = 1 THEN 'ALL CATEGORIES' ELSE category END AS category,
       CAST(GROUPING(customer_state, category) AS INTEGER) AS grouping_level,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count, CAST(SUM(price) AS DECIMAL(20,2)) AS revenue
FROM sales
GROUP BY ROLLUP (customer_state, category)
