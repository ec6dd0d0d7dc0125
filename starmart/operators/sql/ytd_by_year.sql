-- base: monthly_revenue
-- Year-to-date revenue by month number for 2016, 2017 and 2018.
SELECT month_num,
       CAST(MAX(ytd_revenue) FILTER (WHERE year_num = 2016) AS DECIMAL(20,2)) AS ytd_2016,
       CAST(MAX(ytd_revenue) FILTER (WHERE year_num = 2017) AS DECIMAL(20,2)) AS ytd_2017,
       CAST(MAX(ytd_revenue) FILTER (WHERE year_num = 2018) AS DECIMAL(20,2)) AS ytd_2018
FROM base WHERE year_num IN (2016, 2017, 2018) GROUP BY month_num
