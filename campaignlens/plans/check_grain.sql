-- (campaign, customer) pairs held by more than one funnel row.
SELECT campaign_id, customer_id, COUNT(*) AS rows FROM campaign_events
GROUP BY campaign_id, customer_id HAVING COUNT(*) > 1
