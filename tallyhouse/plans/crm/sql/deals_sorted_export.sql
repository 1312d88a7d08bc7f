SELECT row_number() OVER (ORDER BY close_date NULLS LAST, opportunity_id) AS seq_no, * FROM deals
