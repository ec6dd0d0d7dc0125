-- The default calendar, 2016-01-01 to 2019-12-31.
, days AS (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2019-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS calendar_date,
       CAST(isodow(d) AS INTEGER) AS day_of_week_num, dayname(d) AS day_name, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(week(d) AS INTEGER) AS iso_week_num, CAST(month(d) AS INTEGER) AS month_num, monthname(d) AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter_num, CAST(year(d) AS INTEGER) AS year_num, strftime(d, '%Y-%m') AS year_month,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date, CASE WHEN isodow(d) >= 6 THEN 'Y' ELSE 'N' END AS is_weekend
FROM days
