-- Shared recipients of every pair of campaigns whose audiences intersect.
WITH a AS (SELECT DISTINCT campaign_id, customer_id FROM campaign_events WHERE customer_id IS NOT NULL),
sizes AS (SELECT campaign_id, COUNT(*) AS n FROM a GROUP BY campaign_id),
pairs AS (SELECT x.campaign_id AS campaign_a, y.campaign_id AS campaign_b, COUNT(*) AS shared_customers
          FROM a x JOIN a y ON x.customer_id = y.customer_id AND x.campaign_id < y.campaign_id GROUP BY 1, 2)
SELECT campaign_a, campaign_b, shared_customers, sa.n AS audience_a, sb.n AS audience_b,
       CAST(shared_customers AS DOUBLE) / (sa.n + sb.n - shared_customers) AS jaccard
FROM pairs JOIN sizes sa ON sa.campaign_id = campaign_a JOIN sizes sb ON sb.campaign_id = campaign_b
