-- Revenue and distinct orders by year, by payment type label, and in total.
SELECT CASE GROUPING(year_num, payment_desc) WHEN 1 THEN 'YEAR' WHEN 2 THEN 'PAYMENT TYPE' ELSE 'TOTAL' END AS breakdown,
       CAST(year_num AS INTEGER) AS year_num, payment_desc AS payment_type,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count, CAST(SUM(price) AS DECIMAL(20,2)) AS revenue
FROM sales
GROUP BY GROUPING SETS ((year_num), (payment_desc), ())
