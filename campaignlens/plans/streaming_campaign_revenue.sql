-- Per-campaign revenue over the current version of each transaction.
WITH latest AS (SELECT DISTINCT t.* FROM campaign_transactions t
                WHERE exported_at = (SELECT MAX(exported_at) FROM campaign_transactions u WHERE u.transaction_id = t.transaction_id)),
cur AS (SELECT * FROM latest WHERE transaction_id IN (SELECT transaction_id FROM latest GROUP BY transaction_id HAVING COUNT(*) = 1))
SELECT campaign_id, COUNT(*) AS transactions, COUNT(*) FILTER (WHERE lower(trim(status)) = 'refunded') AS refunds,
       COALESCE(SUM(net_amount), 0.0) AS net_revenue
FROM cur GROUP BY campaign_id
