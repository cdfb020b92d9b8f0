-- Net revenue and sales per sale day and campaign.
SELECT CASE WHEN regexp_matches(trim(transaction_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) END AS sale_date, campaign_id, COUNT(*) AS rows,
       COUNT(DISTINCT transaction_id) AS transactions, COALESCE(SUM(net_amount), 0.0) AS net_revenue
FROM campaign_transactions GROUP BY ALL
