-- Funnel by channel and the recipient's own segment.
WITH ch AS (SELECT campaign_id, CASE WHEN COUNT(channel) = COUNT(*) AND MIN(channel) = MAX(channel) THEN MIN(channel) END AS channel
            FROM campaigns GROUP BY campaign_id),
seg AS (SELECT customer_id, CASE WHEN COUNT(customer_segment) = COUNT(*) AND MIN(customer_segment) = MAX(customer_segment)
                                 THEN MIN(customer_segment) END AS customer_segment FROM customers GROUP BY customer_id)
SELECT ch.channel, seg.customer_segment, COUNT(*) AS sent, COUNT(*) FILTER (WHERE opened) AS opened,
       COUNT(*) FILTER (WHERE clicked) AS clicked, COUNT(*) FILTER (WHERE converted) AS converted,
       CAST(COUNT(*) FILTER (WHERE opened) AS DOUBLE) / COUNT(*) AS open_rate,
       CAST(COUNT(*) FILTER (WHERE clicked) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE opened), 0) AS click_rate,
       CAST(COUNT(*) FILTER (WHERE converted) AS DOUBLE) / COUNT(*) AS conversion_rate
FROM campaign_events e LEFT JOIN ch ON e.campaign_id = ch.campaign_id LEFT JOIN seg ON e.customer_id = seg.customer_id
GROUP BY ch.channel, seg.customer_segment
