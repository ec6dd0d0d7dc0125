-- Distinct orders per ISO weekday for 2017 and 2018.
, d AS (SELECT DISTINCT order_id, order_date FROM sales WHERE year_num IN (2017, 2018))
SELECT CAST(isodow(order_date) AS INTEGER) AS day_of_week_num, dayname(order_date) AS day_name,
       CAST(COUNT(*) FILTER (WHERE year(order_date) = 2017) AS BIGINT) AS orders_2017,
       CAST(COUNT(*) FILTER (WHERE year(order_date) = 2018) AS BIGINT) AS orders_2018
FROM d GROUP BY 1, 2
