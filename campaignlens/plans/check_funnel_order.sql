-- Funnel rows per campaign with stages missing or out of order.
SELECT campaign_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE sent IS NOT TRUE) AS not_sent,
       COUNT(*) FILTER (WHERE clicked AND opened IS NOT TRUE) AS click_without_open,
       COUNT(*) FILTER (WHERE converted AND clicked IS NOT TRUE) AS conversion_without_click,
       COUNT(*) FILTER (WHERE opened IS NULL OR clicked IS NULL OR converted IS NULL) AS null_flags
FROM campaign_events GROUP BY campaign_id
