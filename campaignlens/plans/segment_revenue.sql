-- Sales by the buyer's own segment.
WITH seg AS (SELECT customer_id, CASE WHEN COUNT(customer_segment) = COUNT(*) AND MIN(customer_segment) = MAX(customer_segment)
                                      THEN MIN(customer_segment) END AS customer_segment
             FROM customers GROUP BY customer_id)
SELECT seg.customer_segment, COUNT(DISTINCT t.customer_id) AS buyers, COUNT(DISTINCT t.transaction_id) AS transactions,
       COALESCE(SUM(t.net_amount), 0.0) AS net_revenue
FROM campaign_transactions t LEFT JOIN seg ON t.customer_id = seg.customer_id GROUP BY seg.customer_segment
