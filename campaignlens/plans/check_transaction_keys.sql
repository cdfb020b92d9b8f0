-- Transaction ids with no equal id in the customer master or the plan, with their net amount.
SELECT 'customer' AS "check", customer_id AS key_value, COUNT(*) AS rows, COALESCE(SUM(net_amount), 0.0) AS net_amount
FROM campaign_transactions t
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'campaign', campaign_id, COUNT(*), COALESCE(SUM(net_amount), 0.0) FROM campaign_transactions t
WHERE NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = t.campaign_id) GROUP BY campaign_id
