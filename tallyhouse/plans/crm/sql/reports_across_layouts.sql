SELECT unnest(['initial', 'changed']) AS layout, * FROM {{all_reports}}
