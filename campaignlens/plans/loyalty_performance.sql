-- Funnel and sales of loyalty members, non-members and unknown buyers.
WITH l AS (SELECT customer_id, CASE WHEN COUNT(loyalty_member) = COUNT(*) AND MIN(loyalty_member) = MAX(loyalty_member)
                                    THEN MIN(loyalty_member) END AS loyalty_member FROM customers GROUP BY customer_id),
g AS (SELECT * FROM (VALUES (TRUE), (FALSE), (NULL)) v(loyalty_member)),
f AS (SELECT l.loyalty_member, COUNT(*) AS recipients, COUNT(*) FILTER (WHERE e.converted) AS converted
      FROM campaign_events e LEFT JOIN l ON e.customer_id = l.customer_id GROUP BY l.loyalty_member),
s AS (SELECT l.loyalty_member, COUNT(DISTINCT t.transaction_id) AS transactions, SUM(t.net_amount) AS net_revenue,
             AVG(t.net_amount) AS average_order_value
      FROM campaign_transactions t LEFT JOIN l ON t.customer_id = l.customer_id GROUP BY l.loyalty_member)
SELECT g.loyalty_member, CAST(COALESCE(f.recipients, 0) AS BIGINT) AS recipients, CAST(COALESCE(f.converted, 0) AS BIGINT) AS converted,
       CAST(f.converted AS DOUBLE) / NULLIF(f.recipients, 0) AS conversion_rate,
       CAST(COALESCE(s.transactions, 0) AS BIGINT) AS transactions, COALESCE(s.net_revenue, 0.0) AS net_revenue, s.average_order_value
FROM g LEFT JOIN f ON g.loyalty_member IS NOT DISTINCT FROM f.loyalty_member
       LEFT JOIN s ON g.loyalty_member IS NOT DISTINCT FROM s.loyalty_member
