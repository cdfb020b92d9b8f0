-- Converted recipients versus attributed buyers per campaign.
WITH conv AS (SELECT DISTINCT campaign_id, customer_id FROM campaign_events WHERE converted AND customer_id IS NOT NULL AND campaign_id IS NOT NULL),
buy AS (SELECT DISTINCT campaign_id, customer_id FROM campaign_transactions WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL),
ids AS (SELECT campaign_id FROM campaign_events WHERE campaign_id IS NOT NULL UNION SELECT campaign_id FROM campaign_transactions WHERE campaign_id IS NOT NULL)
SELECT ids.campaign_id,
       (SELECT COUNT(*) FROM conv WHERE conv.campaign_id = ids.campaign_id) AS converted_customers,
       (SELECT COUNT(*) FROM buy WHERE buy.campaign_id = ids.campaign_id) AS buyers,
       (SELECT COUNT(*) FROM conv JOIN buy USING (campaign_id, customer_id) WHERE conv.campaign_id = ids.campaign_id) AS converted_with_purchase,
       (SELECT COUNT(*) FROM conv WHERE conv.campaign_id = ids.campaign_id AND NOT EXISTS (SELECT 1 FROM buy WHERE buy.campaign_id = conv.campaign_id AND buy.customer_id = conv.customer_id)) AS converted_without_purchase,
       (SELECT COUNT(*) FROM buy WHERE buy.campaign_id = ids.campaign_id AND NOT EXISTS (SELECT 1 FROM conv WHERE conv.campaign_id = buy.campaign_id AND conv.customer_id = buy.customer_id)) AS buyers_without_conversion
FROM ids
