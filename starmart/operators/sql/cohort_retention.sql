-- Share of each first-purchase cohort active N months later, offsets 0..35, zeros filled.
, pm AS (SELECT DISTINCT person, month_start FROM sales WHERE person IS NOT NULL),
firsts AS (SELECT person, min(month_start) AS cohort_month FROM pm GROUP BY person),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_month),
active AS (
  SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, pm.month_start) AS INTEGER) AS months_since_first,
         COUNT(*) AS active_customers
  FROM pm JOIN firsts f USING (person) GROUP BY 1, 2),
last_month AS (SELECT max(month_start) AS m FROM pm),
grid AS (
  SELECT s.cohort_month, s.cohort_size, CAST(unnest(range(0, least(35, datediff('month', s.cohort_month, lm.m)) + 1)) AS INTEGER)
         AS months_since_first
  FROM sizes s, last_month lm)
SELECT g.cohort_month, g.months_since_first, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(COALESCE(a.active_customers, 0) AS BIGINT) AS active_customers,
       CAST(((2 * COALESCE(a.active_customers, 0) * 10000 + g.cohort_size) // (2 * g.cohort_size)) / 100.0
            AS DECIMAL(20,2)) AS retention_pct
FROM grid g LEFT JOIN active a USING (cohort_month, months_since_first)
