-- Campaigns reaching, opening, clicking and converting each customer.
SELECT customer_id, COUNT(DISTINCT campaign_id) AS campaigns_received,
       COUNT(DISTINCT campaign_id) FILTER (WHERE opened) AS campaigns_opened,
       COUNT(DISTINCT campaign_id) FILTER (WHERE clicked) AS campaigns_clicked,
       COUNT(DISTINCT campaign_id) FILTER (WHERE converted) AS campaigns_converted
FROM campaign_events WHERE customer_id IS NOT NULL GROUP BY customer_id
