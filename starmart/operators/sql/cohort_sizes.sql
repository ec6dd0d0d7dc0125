-- base: cohort_retention
-- Each cohort's size once, cohorts January 2017 to August 2018.
SELECT cohort_month, CAST(MIN(cohort_size) AS BIGINT) AS cohort_size FROM base
WHERE cohort_month BETWEEN DATE '2017-01-01' AND DATE '2018-08-01' GROUP BY cohort_month
