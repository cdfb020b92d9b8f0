-- Daily sales totals over all exports, late ones included.
SELECT CASE WHEN regexp_matches(trim(transaction_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) END AS sale_date, COUNT(*) AS rows, COALESCE(SUM(net_amount), 0.0) AS net_revenue
FROM campaign_transactions WHERE (CASE WHEN regexp_matches(trim(transaction_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) END) IS NOT NULL GROUP BY 1
