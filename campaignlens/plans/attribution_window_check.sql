-- Attributed sales inside, after and before the 0-7 day window after the campaign's end.
WITH ends AS (SELECT campaign_id, CASE WHEN COUNT(CASE WHEN regexp_matches(trim(end_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(end_date), '%Y-%m-%d') AS DATE) END) = COUNT(*) AND MIN(CASE WHEN regexp_matches(trim(end_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(end_date), '%Y-%m-%d') AS DATE) END) = MAX(CASE WHEN regexp_matches(trim(end_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(end_date), '%Y-%m-%d') AS DATE) END)
                                       THEN MIN(CASE WHEN regexp_matches(trim(end_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(end_date), '%Y-%m-%d') AS DATE) END) END AS end_day FROM campaigns GROUP BY campaign_id),
t AS (SELECT t.campaign_id, date_diff('day', ends.end_day, CASE WHEN regexp_matches(trim(t.transaction_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(t.transaction_date), '%Y-%m-%d') AS DATE) END) AS lag
      FROM campaign_transactions t LEFT JOIN ends ON t.campaign_id = ends.campaign_id)
SELECT campaign_id, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag BETWEEN 0 AND 7) AS in_window,
       COUNT(*) FILTER (WHERE lag > 7) AS late, COUNT(*) FILTER (WHERE lag < 0) AS early,
       COUNT(*) FILTER (WHERE lag IS NULL) AS undated
FROM t GROUP BY campaign_id
