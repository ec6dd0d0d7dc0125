-- base: monthly_revenue
-- Revenue, orders and average order value for January 2017 to August 2018.
, t AS (SELECT SUM(revenue) AS r, SUM(order_count) AS n FROM base
        WHERE month_start BETWEEN DATE '2017-01-01' AND DATE '2018-08-01')
SELECT CAST(COALESCE(r, 0) AS DECIMAL(22,2)) AS total_revenue, CAST(COALESCE(n, 0) AS BIGINT) AS total_orders,
       CASE WHEN n > 0 THEN CAST(sign(r) * ((2 * abs(CAST(r * 100 AS HUGEINT)) + n) // (2 * n)) / 100.0 AS DECIMAL(22,2))
       END AS avg_order_value
FROM t
