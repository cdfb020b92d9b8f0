-- Share of each campaign's recipient rows in its target segment.
WITH ids AS (SELECT DISTINCT campaign_id FROM campaigns),
r AS (SELECT e.campaign_id, EXISTS (SELECT 1 FROM customers c JOIN campaigns p ON c.customer_segment = p.target_segment
                                     WHERE c.customer_id = e.customer_id AND p.campaign_id = e.campaign_id) AS in_target
      FROM campaign_events e WHERE e.campaign_id IN (SELECT campaign_id FROM ids))
SELECT ids.campaign_id, CAST(COUNT(r.campaign_id) AS BIGINT) AS recipients,
       CAST(COUNT(*) FILTER (WHERE r.in_target) AS BIGINT) AS in_target,
       CAST(COUNT(*) FILTER (WHERE r.in_target) AS DOUBLE) / NULLIF(COUNT(r.campaign_id), 0) AS in_target_share
FROM ids LEFT JOIN r ON ids.campaign_id = r.campaign_id GROUP BY ids.campaign_id
