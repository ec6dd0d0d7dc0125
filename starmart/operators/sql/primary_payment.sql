-- Each order's primary payment code.
SELECT order_id, ptype AS payment_type FROM primary_pay
