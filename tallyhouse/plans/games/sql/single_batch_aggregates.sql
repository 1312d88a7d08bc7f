SELECT 0::BIGINT AS batch_id, * FROM {{category_averages}}
