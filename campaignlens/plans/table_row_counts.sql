-- Row count of every input table.
SELECT 'customers' AS table_name, COUNT(*) AS rows FROM customers
UNION ALL SELECT 'campaigns', COUNT(*) FROM campaigns
UNION ALL SELECT 'campaign_events', COUNT(*) FROM campaign_events
UNION ALL SELECT 'campaign_transactions', COUNT(*) FROM campaign_transactions
UNION ALL SELECT 'conversion_orders', COUNT(*) FROM conversion_orders
UNION ALL SELECT 'plan_revisions', COUNT(*) FROM plan_revisions
UNION ALL SELECT 'channel_rates', COUNT(*) FROM channel_rates
