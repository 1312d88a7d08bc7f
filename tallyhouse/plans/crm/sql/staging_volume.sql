SELECT changed_at::DATE AS day, count(*) AS changes, count(DISTINCT opportunity_id) AS deals,
       sum(close_value)::DECIMAL(24, 2) AS total_value
FROM deal_changes
GROUP BY day
