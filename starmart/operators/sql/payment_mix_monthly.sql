-- Monthly revenue by primary payment code with credit card and boleto shares.
, m AS (
  SELECT month_start,
    CAST(COALESCE(SUM(price) FILTER (WHERE payment_code = 'credit_card'), 0) AS DECIMAL(20,2)) AS credit_card_revenue,
    CAST(COALESCE(SUM(price) FILTER (WHERE payment_code = 'boleto'), 0) AS DECIMAL(20,2)) AS boleto_revenue,
    CAST(COALESCE(SUM(price) FILTER (WHERE payment_code = 'voucher'), 0) AS DECIMAL(20,2)) AS voucher_revenue,
    CAST(COALESCE(SUM(price) FILTER (WHERE payment_code = 'debit_card'), 0) AS DECIMAL(20,2)) AS debit_card_revenue,
    CAST(COALESCE(SUM(price) FILTER (WHERE payment_code NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card')), 0)
         AS DECIMAL(20,2)) AS other_revenue,
    CAST(SUM(price) AS DECIMAL(20,2)) AS total_revenue
  FROM sales GROUP BY month_start)
SELECT *,
  CASE WHEN total_revenue = 0 THEN NULL ELSE CAST(sign(credit_card_revenue) *
    ((2 * abs(CAST(credit_card_revenue * 100 AS HUGEINT)) * 1000 + CAST(total_revenue * 100 AS HUGEINT))
     // (2 * CAST(total_revenue * 100 AS HUGEINT))) / 10.0 AS DECIMAL(20,1)) END AS credit_card_share_pct,
  CASE WHEN total_revenue = 0 THEN NULL ELSE CAST(sign(boleto_revenue) *
    ((2 * abs(CAST(boleto_revenue * 100 AS HUGEINT)) * 1000 + CAST(total_revenue * 100 AS HUGEINT))
     // (2 * CAST(total_revenue * 100 AS HUGEINT))) / 10.0 AS DECIMAL(20,1)) END AS boleto_share_pct
FROM m
