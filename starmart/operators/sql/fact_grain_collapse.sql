-- Grain keys held by several valid lines, with the kept line's amounts.
SELECT order_id, order_item_id, CAST(valid_lines AS BIGINT) AS valid_lines, CAST(valid_lines - 1 AS BIGINT) AS collapsed,
       price AS kept_price, freight_value AS kept_freight
FROM valid WHERE kept_rank = 1 AND valid_lines >= 2
