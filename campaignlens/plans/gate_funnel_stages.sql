-- Funnel flags made consistent.
SELECT customer_id, campaign_id, sent, opened IS TRUE AS opened,
       opened IS TRUE AND clicked IS TRUE AS clicked,
       opened IS TRUE AND clicked IS TRUE AND converted IS TRUE AS converted
FROM campaign_events
