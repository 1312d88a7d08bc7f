SELECT DISTINCT * FROM deal_changes
WHERE opportunity_id IS NOT NULL AND sales_agent IS NOT NULL
  AND product IS NOT NULL AND deal_stage IS NOT NULL
