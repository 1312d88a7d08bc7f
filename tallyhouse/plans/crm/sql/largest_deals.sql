FROM deals ORDER BY close_value DESC NULLS LAST, opportunity_id LIMIT 20
