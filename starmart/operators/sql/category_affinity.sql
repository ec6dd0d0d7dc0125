-- Pairs of categories bought by the same people, with confidence both ways and lift.
, bought AS (SELECT DISTINCT person, category FROM sales WHERE person IS NOT NULL AND category <> 'unknown'),
buyers AS (SELECT category, COUNT(*) AS n FROM bought GROUP BY category),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, COUNT(*) AS people_both
  FROM bought a JOIN bought b ON a.person = b.person AND a.category < b.category GROUP BY 1, 2)
SELECT category_a, category_b, a.n AS people_a, b.n AS people_b, people_both,
       people_both / a.n AS confidence_ab, people_both / b.n AS confidence_ba,
       CAST(people_both AS DOUBLE) * (SELECT COUNT(DISTINCT person) FROM bought) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN buyers a ON a.category = category_a JOIN buyers b ON b.category = category_b
