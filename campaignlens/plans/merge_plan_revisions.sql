-- The plan with each field at its latest non-NULL revision (revised_at, then source_file, then larger value).
WITH known AS (SELECT * FROM plan_revisions WHERE campaign_id IN (SELECT campaign_id FROM campaigns)),
s AS (SELECT campaign_id,
             arg_max(budget, (revised_at, source_file, budget)) FILTER (WHERE budget IS NOT NULL) AS budget,
             arg_max(conversion_target, (revised_at, source_file, conversion_target)) FILTER (WHERE conversion_target IS NOT NULL) AS conversion_target,
             arg_max(roas_target, (revised_at, source_file, roas_target)) FILTER (WHERE roas_target IS NOT NULL) AS roas_target,
             arg_max(end_date, (revised_at, source_file, end_date)) FILTER (WHERE end_date IS NOT NULL) AS end_date,
             MAX(revised_at) AS last_revised_at
      FROM known GROUP BY campaign_id)
SELECT c.campaign_id, c.campaign_name, c.channel, c.start_date, COALESCE(s.end_date, c.end_date) AS end_date,
       COALESCE(s.budget, c.budget) AS budget, c.target_segment,
       COALESCE(s.conversion_target, c.conversion_target) AS conversion_target,
       COALESCE(s.roas_target, c.roas_target) AS roas_target, s.last_revised_at
FROM campaigns c LEFT JOIN s ON c.campaign_id = s.campaign_id
