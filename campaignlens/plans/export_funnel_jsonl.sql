-- Funnel rows as written: the same multiset of rows.
SELECT customer_id, campaign_id, sent, opened, clicked, converted FROM campaign_events
