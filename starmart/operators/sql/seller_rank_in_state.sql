-- The ten highest-revenue sellers per seller state with their share of the state.
, g AS (
  SELECT seller_state, seller_id, seller_city, CAST(SUM(price) AS DECIMAL(20,2)) AS revenue,
         CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
  FROM sales GROUP BY seller_state, seller_id, seller_city),
r AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY seller_state ORDER BY revenue DESC) AS INTEGER) AS seller_rank,
         SUM(revenue) OVER (PARTITION BY seller_state) AS state_total
  FROM g)
SELECT seller_state, seller_rank, seller_id, seller_city, revenue, order_count,
  CASE WHEN state_total = 0 THEN NULL ELSE CAST(sign(revenue) * sign(state_total) *
    ((2 * abs(CAST(revenue * 100 AS HUGEINT)) * 10000 + abs(CAST(state_total * 100 AS HUGEINT)))
     // (2 * abs(CAST(state_total * 100 AS HUGEINT)))) / 100.0 AS DECIMAL(20,2)) END AS state_revenue_share_pct
FROM r WHERE seller_rank <= 10
