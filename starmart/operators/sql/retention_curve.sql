-- base: cohort_retention
-- Size-weighted retention for offsets 1 to 12, cohorts January 2017 to August 2018.
, g AS (SELECT months_since_first, SUM(active_customers) AS a, SUM(cohort_size) AS p FROM base
        WHERE cohort_month BETWEEN DATE '2017-01-01' AND DATE '2018-08-01' AND months_since_first BETWEEN 1 AND 12
        GROUP BY months_since_first)
SELECT months_since_first, CAST(a AS BIGINT) AS active_customers, CAST(p AS BIGINT) AS cohort_people,
       CAST(((2 * a * 10000 + p) // (2 * p)) / 10000.0 AS DECIMAL(10,4)) AS retention_rate
FROM g
