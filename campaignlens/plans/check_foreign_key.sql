-- Funnel ids with no equal id in the customer master or the plan.
SELECT 'customer' AS "check", customer_id AS key_value, COUNT(*) AS rows FROM campaign_events e
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = e.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'campaign', campaign_id, COUNT(*) FROM campaign_events e
WHERE NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = e.campaign_id) GROUP BY campaign_id
