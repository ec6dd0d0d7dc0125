-- base: customer_delta
-- The customer change file read back: the change rows unchanged.
SELECT * FROM base
