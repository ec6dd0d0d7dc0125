-- One row per person with the address of their earliest order.
SELECT person AS customer_unique_id, zip_code_prefix, city, state FROM earliest
