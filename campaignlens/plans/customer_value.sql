-- Per-buyer totals and first and last purchase days.
SELECT customer_id, COUNT(DISTINCT transaction_id) AS transactions, COUNT(DISTINCT campaign_id) AS campaigns,
       COALESCE(SUM(net_amount), 0.0) AS net_revenue,
       MIN(CASE WHEN regexp_matches(trim(transaction_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) END) AS first_purchase, MAX(CASE WHEN regexp_matches(trim(transaction_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) END) AS last_purchase
FROM campaign_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
