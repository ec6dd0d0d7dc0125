-- Category revenue per quarter of 2017 and 2018; empty cells stay NULL.
SELECT category,
  CAST(SUM(price) FILTER (WHERE year_num = 2017 AND quarter(order_date) = 1) AS DECIMAL(20,2)) AS rev_2017_q1,
  CAST(SUM(price) FILTER (WHERE year_num = 2017 AND quarter(order_date) = 2) AS DECIMAL(20,2)) AS rev_2017_q2,
  CAST(SUM(price) FILTER (WHERE year_num = 2017 AND quarter(order_date) = 3) AS DECIMAL(20,2)) AS rev_2017_q3,
  CAST(SUM(price) FILTER (WHERE year_num = 2017 AND quarter(order_date) = 4) AS DECIMAL(20,2)) AS rev_2017_q4,
  CAST(SUM(price) FILTER (WHERE year_num = 2018 AND quarter(order_date) = 1) AS DECIMAL(20,2)) AS rev_2018_q1,
  CAST(SUM(price) FILTER (WHERE year_num = 2018 AND quarter(order_date) = 2) AS DECIMAL(20,2)) AS rev_2018_q2,
  CAST(SUM(price) FILTER (WHERE year_num = 2018 AND quarter(order_date) = 3) AS DECIMAL(20,2)) AS rev_2018_q3,
  CAST(SUM(price) FILTER (WHERE year_num = 2018 AND quarter(order_date) = 4) AS DECIMAL(20,2)) AS rev_2018_q4
FROM sales WHERE year_num IN (2017, 2018)
GROUP BY category
