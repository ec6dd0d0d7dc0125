-- People whose latest-order address differs from their earliest-order address.
, j AS (SELECT c.*, o.ts FROM c JOIN o ON c.customer_id = o.customer_id WHERE c.person IS NOT NULL),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY person ORDER BY ts IS NULL, ts, customer_id) AS first_rank,
            ROW_NUMBER() OVER (PARTITION BY person ORDER BY ts IS NULL DESC, ts DESC, customer_id DESC) AS last_rank
  FROM j),
e AS (SELECT * FROM r WHERE first_rank = 1),
x AS (SELECT * FROM r WHERE last_rank = 1)
SELECT x.customer_id, x.person AS customer_unique_id, x.zip AS customer_zip_code_prefix, x.city AS customer_city,
       x.state AS customer_state
FROM e JOIN x USING (person)
WHERE (CASE WHEN e.zip IS NULL THEN NULL ELSE lpad(e.zip, 5, '0') END)
        IS DISTINCT FROM (CASE WHEN x.zip IS NULL THEN NULL ELSE lpad(x.zip, 5, '0') END)
   OR e.city IS DISTINCT FROM x.city OR e.state IS DISTINCT FROM x.state
