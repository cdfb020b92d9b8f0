-- Plan rows whose dates, budget or targets cannot be used as entered.
SELECT campaign_id,
       (CASE WHEN regexp_matches(trim(start_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE) END) IS NULL AS bad_start_date,
       (CASE WHEN regexp_matches(trim(end_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(end_date), '%Y-%m-%d') AS DATE) END) IS NULL AS bad_end_date,
       COALESCE((CASE WHEN regexp_matches(trim(end_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(end_date), '%Y-%m-%d') AS DATE) END) < (CASE WHEN regexp_matches(trim(start_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE) END), FALSE) AS end_before_start,
       COALESCE(budget = 0, TRUE) AS missing_budget,
       COALESCE(conversion_target < 0 OR conversion_target > 1, TRUE) AS target_out_of_range,
       roas_target IS NULL AS roas_target_missing
FROM campaigns
