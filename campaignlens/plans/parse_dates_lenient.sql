-- Sale date text typed leniently.
SELECT transaction_id, exported_at, transaction_date AS transaction_date_text, CASE WHEN regexp_matches(trim(transaction_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) END AS transaction_date
FROM campaign_transactions
