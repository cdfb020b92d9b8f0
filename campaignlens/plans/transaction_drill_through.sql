-- Each sale with its campaign's name and channel and its buyer's segment and loyalty.
WITH c AS (SELECT campaign_id,
                  CASE WHEN COUNT(campaign_name) = COUNT(*) AND MIN(campaign_name) = MAX(campaign_name) THEN MIN(campaign_name) END AS campaign_name,
                  CASE WHEN COUNT(channel) = COUNT(*) AND MIN(channel) = MAX(channel) THEN MIN(channel) END AS channel
           FROM campaigns GROUP BY campaign_id),
k AS (SELECT customer_id,
             CASE WHEN COUNT(customer_segment) = COUNT(*) AND MIN(customer_segment) = MAX(customer_segment) THEN MIN(customer_segment) END AS customer_segment,
             CASE WHEN COUNT(loyalty_member) = COUNT(*) AND MIN(loyalty_member) = MAX(loyalty_member) THEN MIN(loyalty_member) END AS loyalty_member
      FROM customers GROUP BY customer_id)
SELECT t.transaction_id, t.exported_at, t.campaign_id, t.customer_id, CASE WHEN regexp_matches(trim(t.transaction_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(t.transaction_date), '%Y-%m-%d') AS DATE) END AS sale_date, t.status, t.net_amount,
       c.campaign_name, c.channel, k.customer_segment, k.loyalty_member
FROM campaign_transactions t LEFT JOIN c ON t.campaign_id = c.campaign_id LEFT JOIN k ON t.customer_id = k.customer_id
