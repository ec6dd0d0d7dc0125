-- base: cohort_retention
-- Retention rate by cohort and offset (offset 0 left out), cohorts January 2017 to August 2018.
SELECT cohort_month, months_since_first,
       CAST(((2 * active_customers * 10000 + cohort_size) // (2 * cohort_size)) / 10000.0 AS DECIMAL(10,4)) AS retention_rate
FROM base WHERE cohort_month BETWEEN DATE '2017-01-01' AND DATE '2018-08-01' AND months_since_first >= 1
