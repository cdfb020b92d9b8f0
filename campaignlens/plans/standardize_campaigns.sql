-- Clean plan: trimmed names, canonical channel and segment, typed dates, equal rows once.
SELECT DISTINCT campaign_id, trim(campaign_name) AS campaign_name,
       CASE lower(trim(channel)) WHEN 'email' THEN 'Email' WHEN 'paid social' THEN 'Paid Social' WHEN 'sms' THEN 'SMS'
            WHEN 'push' THEN 'Push' WHEN 'paid search' THEN 'Paid Search' END AS channel,
       CASE WHEN regexp_matches(trim(start_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE) END AS start_date, CASE WHEN regexp_matches(trim(end_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(end_date), '%Y-%m-%d') AS DATE) END AS end_date, budget,
       CASE lower(trim(target_segment)) WHEN 'active' THEN 'Active' WHEN 'new' THEN 'New' WHEN 'at risk' THEN 'At Risk'
            WHEN 'high value' THEN 'High Value' END AS target_segment,
       conversion_target, roas_target
FROM campaigns
