-- Monthly revenue with empty months filled, growth and year-to-date totals.
, per_month AS (
  SELECT month_start, COUNT(DISTINCT order_id) AS order_count, SUM(price) AS revenue FROM sales GROUP BY month_start),
spine AS (
  SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM per_month),
m AS (
  SELECT s.month_start, COALESCE(p.order_count, 0) AS order_count, CAST(COALESCE(p.revenue, 0) AS DECIMAL(20,2)) AS revenue
  FROM spine s LEFT JOIN per_month p USING (month_start)),
w AS (
  SELECT *, LAG(revenue) OVER (ORDER BY month_start) AS prev,
         SUM(revenue) OVER (PARTITION BY year(month_start) ORDER BY month_start
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
  FROM m)
SELECT month_start, CAST(year(month_start) AS INTEGER) AS year_num, CAST(month(month_start) AS INTEGER) AS month_num,
       CAST(order_count AS BIGINT) AS order_count, revenue,
       CASE WHEN order_count = 0 THEN NULL ELSE CAST(
         sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + order_count) // (2 * order_count)) / 100.0
         AS DECIMAL(20,2)) END AS avg_order_value,
       CAST(prev AS DECIMAL(20,2)) AS prev_month_revenue,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE CAST(
         sign(revenue - prev) * sign(prev) *
         ((2 * abs(CAST((revenue - prev) * 100 AS HUGEINT)) * 1000 + abs(CAST(prev * 100 AS HUGEINT)))
          // (2 * abs(CAST(prev * 100 AS HUGEINT)))) / 10.0 AS DECIMAL(20,1)) END AS mom_growth_pct,
       CAST(ytd AS DECIMAL(20,2)) AS ytd_revenue
FROM w
