SELECT DISTINCT array_id, 'same' AS outcome, NULL::VARCHAR AS differing_columns FROM array_values
