-- Exported sales whose stored discount or net differs from the recomputed one.
WITH m AS (SELECT customer_id, bool_and(COALESCE(loyalty_member, FALSE)) AS member FROM customers GROUP BY customer_id),
e AS (SELECT t.*, CASE WHEN t.gross_amount IS NULL THEN NULL WHEN m.member THEN round_even(t.gross_amount * 0.1 * 100, 0) / 100 ELSE 0.0 END AS expected_discount
      FROM campaign_transactions t LEFT JOIN m ON t.customer_id = m.customer_id),
f AS (SELECT *, CASE WHEN status = 'Refunded' THEN -(round_even((gross_amount - expected_discount) * 100, 0) / 100)
                     ELSE round_even((gross_amount - expected_discount) * 100, 0) / 100 END AS expected_net FROM e)
SELECT transaction_id, exported_at, status, gross_amount, discount_amount, expected_discount, net_amount, expected_net
FROM f WHERE discount_amount IS DISTINCT FROM expected_discount OR net_amount IS DISTINCT FROM expected_net
