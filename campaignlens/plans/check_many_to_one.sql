-- Keys repeated on the pricing lookups and whether an order uses them.
SELECT 'customers' AS table_name, customer_id AS key_value, COUNT(*) AS rows,
       customer_id IN (SELECT customer_id FROM conversion_orders WHERE customer_id IS NOT NULL) IS TRUE AS used
FROM customers GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'campaigns', campaign_id, COUNT(*),
       campaign_id IN (SELECT campaign_id FROM conversion_orders WHERE campaign_id IS NOT NULL) IS TRUE
FROM campaigns GROUP BY campaign_id HAVING COUNT(*) > 1
