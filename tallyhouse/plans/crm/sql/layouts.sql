SELECT * FROM (
    VALUES ('initial', 'deals', 'opportunity_id'), ('changed', 'deals', 'account'),
           ('initial', 'accounts', 'account'), ('changed', 'accounts', 'sector'),
           ('initial', 'products', 'product'), ('changed', 'products', 'product'),
           ('initial', 'sales_teams', 'sales_agent'), ('changed', 'sales_teams', 'regional_office')
) AS layouts(layout, table_name, column_name)
