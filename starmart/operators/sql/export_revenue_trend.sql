-- base: monthly_revenue
-- The revenue trend file's fields as text.
SELECT strftime(month_start, '%Y-%m-%d') AS month_start, CAST(year_num AS VARCHAR) AS year_num,
       CAST(month_num AS VARCHAR) AS month_num, CAST(order_count AS VARCHAR) AS order_count,
       CAST(revenue AS VARCHAR) AS revenue, CAST(avg_order_value AS VARCHAR) AS avg_order_value,
       CAST(prev_month_revenue AS VARCHAR) AS prev_month_revenue, CAST(mom_growth_pct AS VARCHAR) AS mom_growth_pct,
       CAST(ytd_revenue AS VARCHAR) AS ytd_revenue
FROM base
