-- base: monthly_revenue
-- Growth direction per month from February 2017 to August 2018.
SELECT month_start, mom_growth_pct,
       CASE WHEN mom_growth_pct >= 0 THEN 'Up' WHEN mom_growth_pct < 0 THEN 'Down' END AS direction
FROM base WHERE month_start > DATE '2017-01-01' AND month_start <= DATE '2018-08-01'
