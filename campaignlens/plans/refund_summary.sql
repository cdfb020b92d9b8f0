-- Refund count, amount and share per attributed campaign.
SELECT campaign_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'refunded') AS refunds,
       COALESCE(SUM(-net_amount) FILTER (WHERE lower(trim(status)) = 'refunded'), 0.0) AS refunded_amount,
       CAST(COUNT(*) FILTER (WHERE lower(trim(status)) = 'refunded') AS DOUBLE) / COUNT(*) AS refund_share
FROM campaign_transactions GROUP BY campaign_id
