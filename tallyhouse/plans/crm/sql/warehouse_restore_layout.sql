SELECT deals.*, segment
FROM deals JOIN {{key_segments}} ON id = opportunity_id
WHERE column_name = 'opportunity_id'
