-- The five buyers with the highest net spend in each campaign.
WITH spend AS (
    SELECT campaign_id, customer_id, COALESCE(SUM(net_amount), 0.0) AS net_revenue
    FROM campaign_transactions WHERE customer_id IS NOT NULL GROUP BY campaign_id, customer_id
), ranked AS (
    SELECT campaign_id, CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY net_revenue DESC, customer_id) AS INTEGER) AS position,
           customer_id, net_revenue FROM spend)
SELECT * FROM ranked WHERE position <= 5
