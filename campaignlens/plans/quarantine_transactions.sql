-- Every exported transaction row with the first failed check.
SELECT t.*,
       CASE WHEN (CASE WHEN regexp_matches(trim(t.transaction_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(t.transaction_date), '%Y-%m-%d') AS DATE) END) IS NULL THEN 'bad_date'
            WHEN lower(trim(t.status)) IS NULL OR lower(trim(t.status)) NOT IN ('completed', 'refunded') THEN 'bad_status'
            WHEN t.gross_amount IS NULL OR t.net_amount IS NULL THEN 'missing_amount'
            WHEN NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = t.campaign_id) THEN 'unknown_campaign'
            WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.customer_id) THEN 'unknown_customer'
       END AS reason
FROM campaign_transactions t
