-- Ids held by two or more rows of their table (NULL counts as one value).
SELECT 'customers' AS table_name, customer_id AS key_value, COUNT(*) AS rows FROM customers GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'campaigns', campaign_id, COUNT(*) FROM campaigns GROUP BY campaign_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'campaign_transactions', transaction_id, COUNT(*) FROM campaign_transactions GROUP BY transaction_id HAVING COUNT(*) > 1
