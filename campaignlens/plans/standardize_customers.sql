-- Clean customer master: canonical segments, one row per id, conflicting ids left out.
WITH s AS (SELECT DISTINCT customer_id,
                  CASE lower(trim(customer_segment)) WHEN 'active' THEN 'Active' WHEN 'new' THEN 'New'
                       WHEN 'at risk' THEN 'At Risk' WHEN 'high value' THEN 'High Value' END AS customer_segment,
                  loyalty_member FROM customers)
SELECT * FROM s WHERE customer_id IN (SELECT customer_id FROM s GROUP BY customer_id HAVING COUNT(*) = 1)
