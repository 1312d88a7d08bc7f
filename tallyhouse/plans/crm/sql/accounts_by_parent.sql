SELECT accounts.*, segment
FROM accounts JOIN {{key_segments}} ON id = account
WHERE column_name = 'subsidiary_of'
