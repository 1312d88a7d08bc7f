SELECT max_rows, min_rows, skew_ratio FROM {{skew_ratio}} WHERE distribution_key = 'opportunity_id'
