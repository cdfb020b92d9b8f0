-- Per export day: rows, rows exported over a week after their sale, undated rows, longest delay.
WITH t AS (SELECT CAST(exported_at AS DATE) AS export_day,
                  date_diff('day', CASE WHEN regexp_matches(trim(transaction_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) END, CAST(exported_at AS DATE)) AS delay FROM campaign_transactions)
SELECT export_day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay > 7) AS late_rows,
       COUNT(*) FILTER (WHERE delay IS NULL) AS undated_rows, CAST(MAX(delay) AS INTEGER) AS max_delay_days
FROM t GROUP BY export_day
