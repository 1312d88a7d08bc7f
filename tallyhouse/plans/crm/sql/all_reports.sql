SELECT 'funnel' AS report, deal_stage AS label, '' AS sub_label, deals, total_value AS amount
FROM {{sales_funnel}}
UNION ALL
SELECT 'office_series', regional_office, series, deals, NULL FROM {{deals_by_office_series}}
UNION ALL
SELECT 'top_groups', group_name, '', deals, revenue FROM {{top_company_groups}}
