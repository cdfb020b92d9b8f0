-- The latest export of each transaction id; ids whose latest exports differ are left out.
WITH latest AS (SELECT DISTINCT t.* FROM campaign_transactions t
                WHERE exported_at = (SELECT MAX(exported_at) FROM campaign_transactions u WHERE u.transaction_id = t.transaction_id)),
single AS (SELECT transaction_id FROM latest GROUP BY transaction_id HAVING COUNT(*) = 1)
SELECT latest.* FROM latest JOIN single USING (transaction_id)
