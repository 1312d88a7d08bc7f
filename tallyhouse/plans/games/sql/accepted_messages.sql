FROM {{typed_messages}}
WHERE casino IS NOT NULL AND game_category IS NOT NULL AND (rtp >= 96 OR isnan(rtp))
