FROM {{feed_backfill}} ORDER BY batch_id DESC, game_category LIMIT 10
