-- Monthly first-purchase cohorts and repeat buyers per later month.
WITH d AS (SELECT DISTINCT customer_id, date_trunc('month', CASE WHEN regexp_matches(trim(transaction_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) END) AS month
           FROM campaign_transactions WHERE customer_id IS NOT NULL AND (CASE WHEN regexp_matches(trim(transaction_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(transaction_date), '%Y-%m-%d') AS DATE) END) IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS cohort_month FROM d GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT CAST(f.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', f.cohort_month, d.month) AS INTEGER) AS months_since,
       COUNT(*) AS buyers, s.cohort_size, CAST(COUNT(*) AS DOUBLE) / s.cohort_size AS retention
FROM d JOIN f USING (customer_id) JOIN s USING (cohort_month) GROUP BY f.cohort_month, months_since, s.cohort_size
